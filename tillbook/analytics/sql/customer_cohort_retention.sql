WITH weeks AS (
    SELECT customer_id, net_revenue, date_trunc('week', order_date)::DATE AS week,
        date_trunc('week', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM order_360
), sizes AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_number, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention_rate,
    sum(net_revenue)::DECIMAL(24,2) AS net_revenue
FROM weeks JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
