SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_web_events WHERE rejection_reason IS NULL
