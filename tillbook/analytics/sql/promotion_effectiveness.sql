SELECT promotion_id, count(order_id) AS order_count, count(*) FILTER (WHERE first_order_flag) AS first_orders,
    count(*) FILTER (WHERE order_date < start_date OR order_date > end_date) AS orders_outside_dates,
    coalesce(sum(link.discount_amount), 0)::DECIMAL(24,2) AS discount_amount,
    coalesce(sum(net_revenue::DOUBLE / promotion_count), 0) AS shared_net_revenue
FROM silver_promotions LEFT JOIN silver_order_promotions link USING (promotion_id) LEFT JOIN order_360 USING (order_id)
GROUP BY ALL
