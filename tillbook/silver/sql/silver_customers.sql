SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_customers WHERE rejection_reason IS NULL
