SELECT row_number() OVER (ORDER BY sum(net_revenue) DESC, customer_id)::INT AS position, customer_id,
    sum(net_revenue)::DECIMAL(24,2) AS net_revenue, sum(order_count)::BIGINT AS order_count
FROM customer_daily GROUP BY customer_id
QUALIFY position <= 100
