SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_products WHERE rejection_reason IS NULL
