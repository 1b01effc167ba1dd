SELECT source_entity, entity_id, event_type AS current_status, occurred_at_utc AS status_occurred_at_utc,
    event_id AS status_event_id, order_id, amount,
    min(occurred_at_utc) OVER (PARTITION BY source_entity, entity_id) AS first_occurred_at
FROM typed_order_events
WHERE is_well_formed AND entity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_entity, entity_id
    ORDER BY occurred_at_utc DESC, ingested_at_utc DESC, event_id DESC, raw_record_id DESC
) = 1
