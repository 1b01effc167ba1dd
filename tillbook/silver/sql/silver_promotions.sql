SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_promotions WHERE rejection_reason IS NULL
