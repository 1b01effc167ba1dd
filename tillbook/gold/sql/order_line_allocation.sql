SELECT order_item_id, order_id, product_id, order_date,
    (quantity * unit_price)::DECIMAL(14,2) AS line_gmv,
    CASE WHEN gross_merchandise_value = 0
        THEN 1 / item_count ELSE line_gmv::DOUBLE / gross_merchandise_value END AS gmv_share,
    gmv_share * discount_amount AS allocated_discount,
    gmv_share * shipping_revenue AS allocated_shipping,
    gmv_share * refunded_amount AS allocated_refund,
    gmv_share * net_revenue AS line_net_revenue,
    CASE
        WHEN net_revenue + refunded_amount <= 0 THEN 0
        ELSE quantity * least(1, refunded_amount::DOUBLE / (net_revenue + refunded_amount))
    END AS estimated_refunded_units
FROM silver_order_items JOIN order_360 USING (order_id)
