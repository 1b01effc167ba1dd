SELECT metric_date, count(stockout_flag) AS counted_products,
    count(*) FILTER (WHERE stockout_flag) AS stockout_products,
    (stockout_products * 100000 // counted_products * 0.00001)::DECIMAL(14,4) AS stockout_rate
FROM product_daily GROUP BY metric_date HAVING counted_products > 0
