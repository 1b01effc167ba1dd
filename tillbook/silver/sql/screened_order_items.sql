-- Every order line record with the reason it is rejected for, if any.
WITH typed AS (
    SELECT $text(order_item_id) AS order_item_id, $text(order_id) AS order_id, $text(product_id) AS product_id,
        $whole(quantity) AS quantity, $money(unit_price) AS unit_price,
        $money(item_discount_amount) AS item_discount_amount, $lineage()
    FROM raw_order_items
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY order_item_id ORDER BY $last_copy_first()) > 1 THEN 'duplicate_order_item_id'
    WHEN order_item_id IS NULL OR (quantity > 0) IS NOT TRUE THEN 'quantity_must_be_positive_integer'
    WHEN (unit_price >= 0 AND item_discount_amount >= 0) IS NOT TRUE THEN 'invalid_order_item_amount'
    WHEN (order_id IN (SELECT order_id FROM silver_orders)) IS NOT TRUE THEN 'invalid_order_reference'
    WHEN (product_id IN (SELECT product_id FROM silver_products)) IS NOT TRUE THEN 'invalid_product_reference'
END AS rejection_reason
FROM typed
