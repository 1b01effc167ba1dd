SELECT * EXCLUDE (arrival_delay_seconds, run_id, source_file, source_row_number) FROM silver_web_events
