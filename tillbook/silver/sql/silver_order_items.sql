SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_order_items WHERE rejection_reason IS NULL
