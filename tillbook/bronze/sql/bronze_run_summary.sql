SELECT run_id, regexp_extract(source_file, '[^/\\]*$') AS file_name, count(*) AS record_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM bronze_rows GROUP BY ALL
