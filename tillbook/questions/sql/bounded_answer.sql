SELECT row_number() OVER (ORDER BY total_orders DESC, e.metric_date)::INT AS position,
    metric_date::VARCHAR AS metric_date, total_orders, net_revenue::DOUBLE AS net_revenue,
    refund_rate::DOUBLE AS refund_rate,
    strftime(data_freshness_utc, '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN epoch_us(data_freshness_utc) % 1000000 = 0 THEN '' ELSE strftime(data_freshness_utc, '.%f') END
        || '+00:00' AS data_freshness_utc
FROM executive_kpis_daily e
QUALIFY position <= 10
