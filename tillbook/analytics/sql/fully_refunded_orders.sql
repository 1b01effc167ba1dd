SELECT order_id, refunded_amount, net_revenue FROM order_360 WHERE refunded_amount > 0 AND net_revenue <= 0
