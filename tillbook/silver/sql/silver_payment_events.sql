SELECT event_id, event_type, occurred_at_utc, ingested_at_utc, payment_id, order_id, amount,
    is_late_arriving, arrival_delay_seconds, raw_record_id, run_id, source_file, source_row_number
FROM screened_order_events WHERE source_entity = 'payment_events' AND rejection_reason IS NULL
