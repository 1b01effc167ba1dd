SELECT customer_id, valid_from_utc, valid_to_utc, city_id, customer_segment,
    valid_from_utc = max(valid_from_utc) OVER (PARTITION BY customer_id) AS is_current,
    raw_record_id, run_id, source_file, source_row_number
FROM screened_customer_profiles WHERE rejection_reason IS NULL
