-- Every city record with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(city_id) AS id, $member(city_name) AS name, $member(country) AS land
    FROM reference_records WHERE $file_is(city_reference.json)
), typed AS (
    SELECT $text(id) AS city_id, $text(name) AS city_name, upper($text(land)) AS country, * EXCLUDE (id, name, land)
    FROM fields
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY city_id ORDER BY $last_copy_first()) > 1 THEN 'duplicate_city_id'
    WHEN city_id IS NULL OR city_name IS NULL THEN 'missing_required_field'
END AS rejection_reason
FROM typed
