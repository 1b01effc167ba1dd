WITH placements AS (
    SELECT DISTINCT $text(order_id) AS order_id, $time(ordered_at_utc) AS ordered_at_utc FROM raw_orders
), captures AS (
    SELECT * FROM typed_order_events
    WHERE source_entity = 'payment_events' AND event_type = 'PAYMENT_CAPTURED' AND event_id IS NOT NULL
)
SELECT p.order_id, ordered_at_utc, count(DISTINCT event_id) AS capture_events, min(occurred_at_utc) AS first_captured_at
FROM placements p
LEFT JOIN captures c
    ON c.order_id = p.order_id AND occurred_at_utc BETWEEN ordered_at_utc AND ordered_at_utc + INTERVAL 24 HOUR
WHERE p.order_id IS NOT NULL AND ordered_at_utc IS NOT NULL
GROUP BY ALL
