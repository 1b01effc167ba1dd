-- Every profile version with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(customer_id) AS id, $member(valid_from_utc) AS starts, $member(valid_to_utc) AS ends,
        $member(city_id) AS city, $member(customer_segment) AS segment
    FROM master_records WHERE $file_is(customer_profiles.json)
), typed AS (
    SELECT $text(id) AS customer_id, $time(starts) AS valid_from_utc, $time(ends) AS valid_to_utc,
        $text(city) AS city_id, lower($text(segment)) AS customer_segment, * EXCLUDE (id, starts, ends, city, segment)
    FROM fields
), checked AS (
    SELECT *, CASE
        WHEN customer_id IS NULL OR (valid_from_utc <= valid_to_utc) IS NOT TRUE THEN 'invalid_temporal_range'
        WHEN (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE THEN 'invalid_customer_reference'
        WHEN (city_id IN (SELECT city_id FROM silver_cities)) IS NOT TRUE THEN 'invalid_city_reference'
    END AS fault
    FROM typed
)
SELECT * EXCLUDE (fault), coalesce(fault, CASE
    WHEN row_number() OVER (PARTITION BY fault, customer_id, valid_from_utc ORDER BY $last_copy_first()) > 1
        THEN 'duplicate_version_key'
END) AS rejection_reason
FROM checked
