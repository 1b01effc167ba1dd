WITH touches AS (
    SELECT customer_id, session_id, campaign_id, min(occurred_at_utc) AS touched_at
    FROM silver_web_events WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL
), served AS (
    SELECT campaign_id, net_revenue, count(*) OVER (PARTITION BY order_id) AS touch_count,
        row_number() OVER (PARTITION BY order_id ORDER BY touched_at DESC, campaign_id) AS recency
    FROM silver_orders o
    JOIN order_360 USING (order_id)
    JOIN touches t
        ON t.customer_id = o.customer_id AND touched_at BETWEEN ordered_at_utc - INTERVAL 168 HOUR AND ordered_at_utc
)
SELECT campaign_id, sum(1 / touch_count) AS credited_orders,
    sum(net_revenue::DOUBLE / touch_count) AS credited_net_revenue,
    count(*) FILTER (WHERE recency = 1) AS last_touch_orders
FROM served GROUP BY ALL
