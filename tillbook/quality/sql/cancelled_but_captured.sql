SELECT order_id, ordered_at_utc, updated_at_utc, count(*) AS capture_events
FROM silver_orders JOIN silver_payment_events USING (order_id)
WHERE status = 'CANCELLED' AND event_type = 'PAYMENT_CAPTURED'
GROUP BY ALL
