SELECT active_category, sales_channel, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (WHERE return_status <> 'NO_RETURN') AS returned_orders,
    returned_orders / count(DISTINCT order_id) AS return_rate
FROM silver_order_items line
JOIN order_360 USING (order_id)
JOIN product_daily p ON p.product_id = line.product_id AND metric_date = order_date
GROUP BY active_category, sales_channel
