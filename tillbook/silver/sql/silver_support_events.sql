SELECT event_id, event_type, occurred_at_utc, ingested_at_utc, ticket_id, customer_id, order_id, reason,
    is_late_arriving, arrival_delay_seconds, raw_record_id, run_id, source_file, source_row_number
FROM screened_order_events WHERE source_entity = 'support_events' AND rejection_reason IS NULL
