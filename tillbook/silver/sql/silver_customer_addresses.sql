SELECT address_id, customer_id, city_id, valid_from_utc, valid_to_utc,
    valid_from_utc = max(valid_from_utc) OVER (PARTITION BY customer_id) AS is_current,
    raw_record_id, run_id, source_file, source_row_number
FROM screened_customer_addresses WHERE rejection_reason IS NULL
