WITH checks (check_name, actual, expected) AS (
    SELECT 'grain_order_360', count(*) - count(DISTINCT order_id), 0 FROM order_360
    UNION ALL SELECT 'grain_customer_daily', count(*) - count(DISTINCT (customer_id, metric_date)), 0
        FROM customer_daily
    UNION ALL SELECT 'grain_product_daily', count(*) - count(DISTINCT (product_id, metric_date)), 0 FROM product_daily
    UNION ALL SELECT 'grain_channel_campaign_daily',
        count(*) - count(DISTINCT (metric_date, sales_channel, campaign_id)), 0
        FROM channel_campaign_daily
    UNION ALL SELECT 'grain_executive_kpis_daily', count(*) - count(DISTINCT metric_date), 0 FROM executive_kpis_daily
    UNION ALL SELECT 'order_count', count(*), (SELECT count(*) FROM silver_orders) FROM order_360
    UNION ALL SELECT 'net_revenue_formula',
        max(abs(net_revenue + refunded_amount + discount_amount - shipping_revenue - gross_merchandise_value)), 0
        FROM order_360
    UNION ALL SELECT 'executive_orders', abs(sum(total_orders) - (SELECT count(*) FROM order_360))::BIGINT, 0
        FROM executive_kpis_daily
    UNION ALL SELECT 'executive_net_revenue', abs(sum(net_revenue) - (SELECT sum(net_revenue) FROM order_360)), 0
        FROM executive_kpis_daily
    UNION ALL SELECT 'nulls_order_360', sum(list_sum([*COLUMNS(*)]))::BIGINT, 0
        FROM (SELECT (COLUMNS(* EXCLUDE (store_id)) IS NULL)::INT FROM order_360)
    UNION ALL SELECT 'nulls_customer_daily', sum(list_sum([*COLUMNS(*)]))::BIGINT, 0
        FROM (SELECT (COLUMNS(* EXCLUDE (active_channel)) IS NULL)::INT FROM customer_daily)
    UNION ALL SELECT 'nulls_channel_campaign_daily', sum(list_sum([*COLUMNS(*)]))::BIGINT, 0
        FROM (SELECT (COLUMNS(* EXCLUDE (roas, conversion_rate)) IS NULL)::INT FROM channel_campaign_daily)
    UNION ALL SELECT 'nulls_executive_kpis_daily', sum(list_sum([*COLUMNS(*)]))::BIGINT, 0
        FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM executive_kpis_daily)
)
SELECT check_name, coalesce(actual, 0)::DECIMAL(24,2) AS actual, expected::DECIMAL(24,2) AS expected,
    CASE WHEN coalesce(actual, 0) = expected THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks
