-- Every ordered pair of different products with the number of orders that hold both.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT order_id) AS pair_orders
FROM silver_order_items a JOIN silver_order_items b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
