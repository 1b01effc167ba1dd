SELECT sales_channel, count(*) AS total_orders, sum(net_revenue)::DECIMAL(24,2) AS net_revenue,
    avg(net_revenue) AS average_order_value, avg((refunded_amount > 0)::INT) AS refund_rate
FROM order_360 GROUP BY ALL
