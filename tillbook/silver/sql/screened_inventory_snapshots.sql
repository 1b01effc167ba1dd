-- Every stock count with the reason it is rejected for, if any.
WITH typed AS (
    SELECT $text(product_id) AS product_id, $text(location_id) AS location_id, $date(snapshot_date) AS snapshot_date,
        $number(available_quantity) AS available_quantity, $number(reserved_quantity) AS reserved_quantity,
        $money(unit_cost) AS unit_cost, $lineage()
    FROM raw_inventory
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY product_id, location_id, snapshot_date ORDER BY $last_copy_first()) > 1
        THEN 'duplicate_inventory_key'
    WHEN snapshot_date IS NULL OR (available_quantity >= 0 AND reserved_quantity >= 0 AND unit_cost >= 0) IS NOT TRUE
        THEN 'invalid_inventory_snapshot'
    WHEN (product_id IN (SELECT product_id FROM silver_products)) IS NOT TRUE THEN 'invalid_product_reference'
    WHEN starts_with(location_id, 'STORE-') AND location_id NOT IN (SELECT store_id FROM silver_stores)
        THEN 'invalid_location_reference'
END AS rejection_reason
FROM typed
