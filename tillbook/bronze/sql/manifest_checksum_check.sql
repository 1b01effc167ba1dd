WITH manifests AS (
    SELECT delivery_id, arg_min(file_text, file_id) FILTER (WHERE ends_with(lower(file_path), 'manifest.json')) AS text
    FROM delivered_files GROUP BY ALL
), listed AS (
    SELECT delivery_id, unnest(map_entries(try((text -> '$.files')::MAP(VARCHAR, VARCHAR))), recursive := true)
    FROM manifests
), compared AS (
    SELECT delivery_id, key AS listed_path, value AS expected_checksum, (
        SELECT sha256(arg_min(file_text, file_id)) FROM delivered_files f
        WHERE f.delivery_id = listed.delivery_id AND ends_with(lower(file_path), lower(key))
    ) AS actual_checksum
    FROM listed
)
SELECT *, CASE
    WHEN actual_checksum IS NULL THEN 'MISSING' WHEN actual_checksum = expected_checksum THEN 'MATCH' ELSE 'MISMATCH'
END AS status
FROM compared
UNION ALL
SELECT delivery_id, 'manifest.json', NULL, NULL, 'NO_MANIFEST' FROM manifests ANTI JOIN listed USING (delivery_id)
