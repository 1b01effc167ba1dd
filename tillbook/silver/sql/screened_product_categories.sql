-- Every category version with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(product_id) AS id, $member(valid_from_utc) AS starts, $member(valid_to_utc) AS ends,
        $member(category_id) AS code, $member(category_name) AS name
    FROM master_records WHERE $file_is(product_categories.json)
), typed AS (
    SELECT $text(id) AS product_id, $time(starts) AS valid_from_utc, $time(ends) AS valid_to_utc,
        $text(code) AS category_id, lower($text(name)) AS category_name, * EXCLUDE (id, starts, ends, code, name)
    FROM fields
), checked AS (
    SELECT *, CASE
        WHEN product_id IS NULL OR category_id IS NULL OR (valid_from_utc <= valid_to_utc) IS NOT TRUE
            THEN 'invalid_product_category'
        WHEN (product_id IN (SELECT product_id FROM silver_products)) IS NOT TRUE THEN 'invalid_product_reference'
    END AS fault
    FROM typed
)
SELECT * EXCLUDE (fault), coalesce(fault, CASE
    WHEN row_number() OVER (PARTITION BY fault, product_id, valid_from_utc ORDER BY $last_copy_first()) > 1
        THEN 'duplicate_version_key'
END) AS rejection_reason
FROM checked
