WITH figures AS (
    SELECT 'order_360' AS table_name, count(*) AS row_count, min(order_date) AS first_date,
        max(order_date) AS last_date,
        sum(gross_merchandise_value) AS gross
    FROM order_360
    UNION ALL
    SELECT 'customer_daily', count(*), min(metric_date), max(metric_date), sum(gross_revenue) FROM customer_daily
    UNION ALL
    SELECT 'product_daily', count(*), min(metric_date), max(metric_date), sum(gross_revenue) FROM product_daily
    UNION ALL
    SELECT 'channel_campaign_daily', count(*), min(metric_date), max(metric_date), sum(gross_revenue)
    FROM channel_campaign_daily
    UNION ALL
    SELECT 'executive_kpis_daily', count(*), min(metric_date), max(metric_date), sum(gross_revenue)
    FROM executive_kpis_daily
)
SELECT * EXCLUDE (gross), coalesce(gross, 0)::DECIMAL(24,2) AS gross_revenue,
    (SELECT run_id FROM silver_orders GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1) AS run_id,
    (SELECT bool_and(status = 'PASS') FROM gold_quality_gate) AS published
FROM figures
