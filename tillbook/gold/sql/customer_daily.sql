WITH bought AS (
    SELECT customer_id, order_date AS metric_date, count(*) AS orders, sum(unit_quantity) AS units,
        sum(gross_merchandise_value) AS gross, sum(net_revenue) AS net
    FROM order_360 GROUP BY ALL
), main_channel AS (
    SELECT customer_id, order_date AS metric_date, sales_channel
    FROM order_360 GROUP BY customer_id, order_date, sales_channel
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY count(*) DESC, sales_channel) = 1
), after_sales AS (
    SELECT o.customer_id, status_occurred_at_utc::DATE AS metric_date, sum(amount) AS refunded,
        count(*) FILTER (WHERE state_table = 'return_state') AS returned
    FROM current_states JOIN order_360 o USING (order_id)
    WHERE current_status = 'REFUND_COMPLETED' OR state_table = 'return_state'
    GROUP BY ALL
), contacts AS (
    SELECT customer_id, occurred_at_utc::DATE AS metric_date, count(DISTINCT ticket_id) AS tickets
    FROM silver_support_events WHERE event_type = 'SUPPORT_TICKET_CREATED' GROUP BY ALL
), first_orders AS (
    SELECT customer_id, min(order_date) AS first_date FROM order_360 GROUP BY ALL
)
SELECT customer_id, metric_date,
    coalesce(orders, 0)::INT AS order_count,
    coalesce(units, 0)::INT AS unit_quantity,
    coalesce(gross, 0)::DECIMAL(14,2) AS gross_revenue,
    coalesce(net, 0)::DECIMAL(14,2) AS net_revenue,
    coalesce(refunded, 0)::DECIMAL(14,2) AS refund_amount,
    coalesce(returned, 0)::INT AS return_count,
    coalesce(tickets, 0)::INT AS support_contacts,
    sales_channel AS active_channel,
    coalesce(metric_date = first_date, false) AS new_customer_flag,
    coalesce(metric_date > first_date, false) AS repeat_customer_flag
FROM bought
FULL JOIN after_sales USING (customer_id, metric_date)
FULL JOIN contacts USING (customer_id, metric_date)
LEFT JOIN main_channel USING (customer_id, metric_date)
LEFT JOIN first_orders USING (customer_id)
