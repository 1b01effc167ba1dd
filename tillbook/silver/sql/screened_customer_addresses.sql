-- Every address version with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(address_id) AS id, $member(customer_id) AS resident, $member(city_id) AS city,
        $member(valid_from_utc) AS starts, $member(valid_to_utc) AS ends
    FROM master_records WHERE $file_is(customer_addresses.json)
), typed AS (
    SELECT $text(id) AS address_id, $text(resident) AS customer_id, $text(city) AS city_id,
        $time(starts) AS valid_from_utc, $time(ends) AS valid_to_utc, * EXCLUDE (id, resident, city, starts, ends)
    FROM fields
), checked AS (
    SELECT *, CASE
        WHEN address_id IS NULL OR (valid_from_utc <= valid_to_utc) IS NOT TRUE THEN 'invalid_address'
        WHEN (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE THEN 'invalid_customer_reference'
        WHEN (city_id IN (SELECT city_id FROM silver_cities)) IS NOT TRUE THEN 'invalid_city_reference'
    END AS fault
    FROM typed
)
SELECT * EXCLUDE (fault), coalesce(fault, CASE
    WHEN row_number() OVER (PARTITION BY fault, address_id ORDER BY valid_from_utc DESC, $last_copy_first()) > 1
        THEN 'duplicate_address_id'
END) AS rejection_reason
FROM checked
