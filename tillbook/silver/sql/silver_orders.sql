SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_orders WHERE rejection_reason IS NULL
