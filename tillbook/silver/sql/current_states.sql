SELECT replace(source_entity, '_events', '_state') AS state_table, entity_id, event_type AS current_status,
    occurred_at_utc AS status_occurred_at_utc, event_id AS status_event_id, order_id,
    CASE WHEN source_entity IN ('payment_events', 'refund_events') THEN amount END AS amount,
    CASE WHEN source_entity = 'support_events' THEN customer_id END AS customer_id,
    CASE WHEN source_entity = 'support_events' THEN reason END AS reason,
    raw_record_id
FROM screened_order_events
WHERE rejection_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY source_entity, entity_id ORDER BY occurred_at_utc DESC, ingested_at_utc DESC, event_id DESC
) = 1
