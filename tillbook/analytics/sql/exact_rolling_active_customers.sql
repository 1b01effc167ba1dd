WITH activities AS (
    SELECT customer_id, ordered_at_utc::DATE AS day FROM silver_orders
    UNION ALL SELECT customer_id, occurred_at_utc::DATE FROM silver_web_events WHERE customer_id IS NOT NULL
)
SELECT metric_date, count(*) FILTER (WHERE day = metric_date) AS activity_count,
    count(DISTINCT customer_id) FILTER (WHERE day = metric_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (WHERE day > metric_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT day AS metric_date FROM activities)
JOIN activities ON day BETWEEN metric_date - 29 AND metric_date
GROUP BY metric_date
