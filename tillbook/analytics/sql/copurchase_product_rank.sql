WITH RECURSIVE products AS (
    SELECT product_a AS product_id, count(*) AS neighbours, sum(pair_orders) AS weight, count(*) OVER () AS n
    FROM product_pairs GROUP BY product_a
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM products
    UNION ALL
    SELECT iteration + 1, product_b, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * pair_orders / weight)
    FROM scores JOIN products USING (product_id) JOIN product_pairs ON product_a = product_id
    WHERE iteration < 20
    GROUP BY iteration, product_b, n
)
SELECT product_id, neighbours, score FROM scores JOIN products USING (product_id) WHERE iteration = 20
