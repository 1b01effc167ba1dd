-- Ratios are rounded in whole numbers, so that exact halves go away from zero.
WITH visits AS (
    SELECT occurred_at_utc::DATE AS metric_date, channel, campaign_id, session_id, event_type, order_id
    FROM silver_web_events WHERE campaign_id IS NOT NULL
), reached AS (
    SELECT metric_date, channel, campaign_id, count(DISTINCT session_id) AS sessions FROM visits GROUP BY ALL
), attributed AS (
    SELECT metric_date, channel, campaign_id, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        sum(gross_merchandise_value) AS gross, sum(net_revenue) AS net, sum(refunded_amount) AS refunded
    FROM (SELECT DISTINCT metric_date, channel, campaign_id, order_id FROM visits WHERE event_type = 'PURCHASE')
    JOIN order_360 USING (order_id) GROUP BY ALL
), spent AS (
    SELECT spend_date AS metric_date, channel, campaign_id, spend_amount FROM silver_campaign_spend
)
SELECT metric_date, channel AS sales_channel, campaign_id,
    coalesce(spend_amount, 0)::DECIMAL(14,2) AS campaign_spend,
    coalesce(orders, 0)::INT AS attributed_orders,
    coalesce(customers, 0)::INT AS attributed_customers,
    coalesce(gross, 0)::DECIMAL(14,2) AS gross_revenue,
    coalesce(net, 0)::DECIMAL(14,2) AS net_revenue,
    coalesce(refunded, 0)::DECIMAL(14,2) AS refunds,
    ((coalesce(net, 0) * 10000000)::HUGEINT // nullif(spend_amount * 100, 0)::HUGEINT * 0.00001)::DECIMAL(14,4) AS roas,
    (coalesce(orders, 0) * 100000 // sessions * 0.00001)::DECIMAL(14,4) AS conversion_rate
FROM spent
FULL JOIN reached USING (metric_date, channel, campaign_id)
LEFT JOIN attributed USING (metric_date, channel, campaign_id)
