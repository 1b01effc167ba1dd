SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_cities WHERE rejection_reason IS NULL
