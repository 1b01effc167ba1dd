SELECT source_entity, count(raw_record_id) AS bronze_rows,
    count(raw_record_id) - count(rejection_reason) AS accepted_rows,
    count(rejection_reason) AS rejected_rows,
    count(*) FILTER (WHERE starts_with(rejection_reason, 'duplicate_')) AS duplicate_rows,
    CASE WHEN ends_with(source_entity, '_events')
        THEN count(*) FILTER (WHERE rejection_reason IS NULL AND is_late_arriving)
    END AS late_rows
FROM expected_files LEFT JOIN screened_records USING (source_entity)
GROUP BY source_entity
