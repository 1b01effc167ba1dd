SELECT product_id, valid_from_utc, valid_to_utc, category_id, category_name,
    valid_from_utc = max(valid_from_utc) OVER (PARTITION BY product_id) AS is_current,
    raw_record_id, run_id, source_file, source_row_number
FROM screened_product_categories WHERE rejection_reason IS NULL
