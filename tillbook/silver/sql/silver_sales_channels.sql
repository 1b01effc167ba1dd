SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_sales_channels WHERE rejection_reason IS NULL
