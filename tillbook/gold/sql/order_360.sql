WITH figures AS (
    SELECT o.*,
        (SELECT coalesce(sum(quantity * unit_price), 0) FROM silver_order_items WHERE order_id = o.order_id) AS gross,
        (SELECT coalesce(sum(item_discount_amount), 0) FROM silver_order_items WHERE order_id = o.order_id)
            + (SELECT coalesce(sum(discount_amount), 0) FROM silver_order_promotions WHERE order_id = o.order_id)
            AS discount,
        (SELECT coalesce(sum(amount), 0) FROM current_states
            WHERE order_id = o.order_id AND current_status = 'PAYMENT_CAPTURED') AS captured,
        (SELECT coalesce(sum(amount), 0) FROM current_states
            WHERE order_id = o.order_id AND current_status = 'REFUND_COMPLETED') AS refunded,
        (SELECT list(current_status) FROM current_states WHERE order_id = o.order_id) AS statuses
    FROM silver_orders o
)
SELECT order_id, customer_id, ordered_at_utc::DATE AS order_date, sales_channel, store_id,
    gross::DECIMAL(14,2) AS gross_merchandise_value,
    discount::DECIMAL(14,2) AS discount_amount,
    shipping_revenue,
    captured::DECIMAL(14,2) AS captured_payment_amount,
    refunded::DECIMAL(14,2) AS refunded_amount,
    (gross - discount + shipping_revenue - refunded)::DECIMAL(14,2) AS net_revenue,
    (SELECT count(*) FROM silver_order_items WHERE order_id = f.order_id)::INT AS item_count,
    (SELECT coalesce(sum(quantity), 0) FROM silver_order_items WHERE order_id = f.order_id)::INT AS unit_quantity,
    status AS order_status,
    CASE
        WHEN list_contains(statuses, 'PAYMENT_CAPTURED') THEN 'PAYMENT_CAPTURED'
        WHEN list_contains(statuses, 'PAYMENT_AUTHORIZED') THEN 'PAYMENT_AUTHORIZED'
        WHEN list_contains(statuses, 'PAYMENT_FAILED') THEN 'PAYMENT_FAILED'
        ELSE 'NO_PAYMENT'
    END AS payment_status,
    coalesce((
        SELECT current_status FROM current_states WHERE order_id = f.order_id AND state_table = 'return_state'
        ORDER BY status_occurred_at_utc DESC, status_event_id DESC LIMIT 1
    ), 'NO_RETURN') AS return_status,
    (SELECT count(DISTINCT promotion_id) FROM silver_order_promotions WHERE order_id = f.order_id)::INT
        AS promotion_count,
    ordered_at_utc = min(ordered_at_utc) OVER (PARTITION BY customer_id) AS first_order_flag
FROM figures f
