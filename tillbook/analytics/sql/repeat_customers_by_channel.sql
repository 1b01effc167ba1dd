SELECT active_channel, count(DISTINCT customer_id) AS repeat_customers
FROM customer_daily WHERE repeat_customer_flag GROUP BY ALL
