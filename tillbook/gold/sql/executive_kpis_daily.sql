-- Ratios are rounded in whole numbers, so that exact halves go away from zero.
WITH trade AS (
    SELECT order_date AS metric_date, count(*) AS orders, sum(gross_merchandise_value) AS gross,
        sum(net_revenue) AS net,
        count_if(order_id IN (SELECT order_id FROM current_states WHERE current_status = 'REFUND_COMPLETED'))
            AS refunded,
        count_if(order_id IN (SELECT order_id FROM current_states WHERE current_status = 'PAYMENT_CAPTURED'))
            AS captured,
        count_if(order_id IN (SELECT order_id FROM current_states WHERE state_table = 'return_state')) AS returned
    FROM order_360 GROUP BY order_date
), people AS (
    SELECT metric_date, count(*) AS seen, count_if(repeat_customer_flag) AS repeating,
        count_if(support_contacts > 0) AS contacting
    FROM customer_daily GROUP BY ALL
), shelves AS (
    SELECT metric_date, count(stockout_flag) AS counted, count_if(stockout_flag) AS sold_out
    FROM product_daily GROUP BY ALL
), moments AS (
    SELECT updated_at_utc AS moment FROM silver_orders UNION ALL SELECT ingested_at_utc FROM accepted_events
)
SELECT metric_date, orders::INT AS total_orders, gross::DECIMAL(14,2) AS gross_revenue,
    net::DECIMAL(14,2) AS net_revenue,
    ((net * 1000)::HUGEINT // orders * 0.001)::DECIMAL(14,2) AS average_order_value,
    coalesce(refunded * 100000 // nullif(captured, 0) * 0.00001, 0)::DECIMAL(14,4) AS refund_rate,
    (returned * 100000 // orders * 0.00001)::DECIMAL(14,4) AS return_rate,
    (repeating * 100000 // seen * 0.00001)::DECIMAL(14,4) AS repeat_customer_rate,
    coalesce(sold_out * 100000 // nullif(counted, 0) * 0.00001, 0)::DECIMAL(14,4) AS stockout_rate,
    seen::INT AS active_customers,
    (contacting * 100000 // seen * 0.00001)::DECIMAL(14,4) AS support_contact_rate,
    (SELECT max(moment) FROM moments) AS data_freshness_utc
FROM trade LEFT JOIN people USING (metric_date) LEFT JOIN shelves USING (metric_date)
