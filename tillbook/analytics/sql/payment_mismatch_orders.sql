WITH bills AS (
    SELECT order_id, order_status, (net_revenue + refunded_amount)::DECIMAL(14,2) AS billed_amount,
        captured_payment_amount, refunded_amount
    FROM order_360
)
SELECT order_id,
    CASE
        WHEN refunded_amount > 0 AND captured_payment_amount = 0 THEN 'refund_without_capture'
        WHEN refunded_amount > captured_payment_amount THEN 'over_refunded'
        WHEN captured_payment_amount > billed_amount THEN 'over_captured'
        WHEN captured_payment_amount < billed_amount AND order_status IS DISTINCT FROM 'CANCELLED' THEN 'under_captured'
    END AS issue,
    * EXCLUDE (order_id)
FROM bills WHERE issue IS NOT NULL
