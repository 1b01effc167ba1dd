SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_stores WHERE rejection_reason IS NULL
