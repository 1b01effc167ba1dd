-- Every product record with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(product_id) AS id, $member(product_name) AS name, $member(sku) AS code,
        $member(unit_price) AS price
    FROM master_records WHERE $file_is(products.json)
), typed AS (
    SELECT $text(id) AS product_id, $text(name) AS product_name, $text(code) AS sku, $money(price) AS unit_price,
        * EXCLUDE (id, name, code, price)
    FROM fields
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY product_id ORDER BY $last_copy_first()) > 1 THEN 'duplicate_product_id'
    WHEN product_id IS NULL OR (unit_price >= 0) IS NOT TRUE THEN 'invalid_product'
END AS rejection_reason
FROM typed
