WITH manifests AS (
    SELECT delivery_id, arg_min(file_text, file_id) AS text
    FROM delivered_files WHERE ends_with(lower(file_path), 'manifest.json') GROUP BY ALL
), stated AS (
    SELECT delivery_id, source_entity, record_count, try(text ->> ('$.record_counts.' || source_entity)) AS figure
    FROM delivery_validation JOIN expected_files ON path = source_file LEFT JOIN manifests USING (delivery_id)
)
SELECT delivery_id, source_entity, $whole(figure) AS listed_records, record_count AS actual_records,
    CASE
        WHEN listed_records IS NULL THEN 'NOT_LISTED' WHEN listed_records = record_count THEN 'MATCH' ELSE 'MISMATCH'
    END AS status
FROM stated
