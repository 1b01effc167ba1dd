-- Every customer record with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(customer_id) AS id, $member(city_id) AS city, $member(customer_segment) AS segment,
        $member(created_at_utc) AS created
    FROM master_records WHERE $file_is(customers.json)
), typed AS (
    SELECT $text(id) AS customer_id, $text(city) AS city_id, lower($text(segment)) AS customer_segment,
        $time(created) AS created_at_utc, * EXCLUDE (id, city, segment, created)
    FROM fields
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY customer_id ORDER BY created_at_utc DESC NULLS LAST, $last_copy_first()) > 1
        THEN 'duplicate_customer_id'
    WHEN customer_id IS NULL OR created_at_utc IS NULL THEN 'invalid_customer'
    WHEN (city_id IN (SELECT city_id FROM silver_cities)) IS NOT TRUE THEN 'invalid_city_reference'
END AS rejection_reason
FROM typed
