SELECT metric_date, count(DISTINCT customer_id) FILTER (WHERE order_count > 0) AS active_customers,
    avg(repeat_customer_flag::INT) AS repeat_customer_rate
FROM customer_daily GROUP BY ALL
