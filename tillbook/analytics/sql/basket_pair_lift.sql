WITH products AS (
    SELECT product_id, count(DISTINCT order_id) AS orders FROM silver_order_items GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM silver_order_items) / (a.orders * b.orders) AS lift
FROM product_pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 3
