-- Every store record with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(store_id) AS id, $member(store_name) AS store_name, $member(city_id) AS city,
        $member(location_type) AS kind
    FROM reference_records WHERE $file_is(stores.json)
), typed AS (
    SELECT $text(id) AS store_id, $text(city) AS city_id, lower($text(kind)) AS location_type,
        * EXCLUDE (id, city, kind)
    FROM fields
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY store_id ORDER BY $last_copy_first()) > 1 THEN 'duplicate_store_id'
    WHEN store_id IS NULL THEN 'missing_store_id'
    WHEN (city_id IN (SELECT city_id FROM silver_cities)) IS NOT TRUE THEN 'invalid_city_reference'
END AS rejection_reason
FROM typed
