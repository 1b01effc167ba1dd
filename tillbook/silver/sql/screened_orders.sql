-- Every order version with the reason it is rejected for, if any.
WITH typed AS (
    SELECT $text(order_id) AS order_id, $text(customer_id) AS customer_id, upper($text(sales_channel)) AS sales_channel,
        $text(store_id) AS store_id, upper($text(status)) AS status, $money(shipping_revenue) AS shipping_revenue,
        $time(ordered_at_utc) AS ordered_at_utc, $time(updated_at_utc) AS updated_at_utc, $lineage()
    FROM raw_orders
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc DESC NULLS LAST, $last_copy_first()) > 1
        THEN 'duplicate_order_id'
    WHEN order_id IS NULL OR customer_id IS NULL OR ordered_at_utc IS NULL OR updated_at_utc IS NULL
        OR (shipping_revenue >= 0) IS NOT TRUE THEN 'invalid_order'
    WHEN (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE THEN 'invalid_customer_reference'
    WHEN (sales_channel IN (SELECT channel_id FROM silver_sales_channels)) IS NOT TRUE
        THEN 'invalid_sales_channel_reference'
    WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM silver_stores) THEN 'invalid_store_reference'
END AS rejection_reason
FROM typed
