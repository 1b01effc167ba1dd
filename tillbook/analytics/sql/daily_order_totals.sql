SELECT order_date, count(*) AS total_orders, sum(captured_payment_amount)::DECIMAL(24,2) AS captured_payment_amount,
    sum(refunded_amount)::DECIMAL(24,2) AS refunded_amount, sum(net_revenue)::DECIMAL(24,2) AS net_revenue
FROM order_360 GROUP BY ALL
