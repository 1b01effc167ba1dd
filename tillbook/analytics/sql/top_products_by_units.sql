SELECT row_number() OVER (ORDER BY sum(units_sold) DESC, product_id)::INT AS position, product_id,
    sum(units_sold)::BIGINT AS units_sold, sum(gross_revenue)::DECIMAL(24,2) AS gross_revenue
FROM product_daily GROUP BY product_id
QUALIFY position <= 100
