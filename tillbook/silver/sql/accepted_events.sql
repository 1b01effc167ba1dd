-- The accepted events of all five event sources.
SELECT source_entity, entity_id, occurred_at_utc, ingested_at_utc, arrival_delay_seconds
FROM screened_order_events WHERE rejection_reason IS NULL
UNION ALL
SELECT 'web_events', session_id, occurred_at_utc, ingested_at_utc, arrival_delay_seconds FROM silver_web_events
