-- Every link of an order to a promotion with the reason it is rejected for, if any.
WITH typed AS (
    SELECT $text(order_id) AS order_id, $text(promotion_id) AS promotion_id,
        $money(discount_amount) AS discount_amount, $lineage()
    FROM raw_order_promotions
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY order_id, promotion_id ORDER BY $last_copy_first()) > 1
        THEN 'duplicate_bridge_key'
    WHEN (discount_amount >= 0) IS NOT TRUE THEN 'invalid_discount_amount'
    WHEN (order_id IN (SELECT order_id FROM silver_orders)) IS NOT TRUE THEN 'invalid_order_reference'
    WHEN (promotion_id IN (SELECT promotion_id FROM silver_promotions)) IS NOT TRUE THEN 'invalid_promotion_reference'
END AS rejection_reason
FROM typed
