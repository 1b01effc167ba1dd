WITH measures AS (
    SELECT count(*) AS has_records,
        count(*) - count(run_id) AS null_run_id,
        count(*) - count(source_file) AS null_source_file,
        count(*) - count(source_row_number) AS null_source_row_number,
        count(*) FILTER (WHERE lacks_payload) AS null_raw_payload,
        count(*) - count(DISTINCT raw_record_id) AS duplicate_raw_record_id
    FROM bronze_rows
)
SELECT check_name, actual, CASE WHEN (check_name = 'has_records') = (actual > 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM measures UNPIVOT (actual FOR check_name IN (COLUMNS(*)))
