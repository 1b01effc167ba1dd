WITH compared AS (
    SELECT *, (SELECT coalesce(sum(line_net_revenue), 0) FROM order_line_allocation WHERE order_id = o.order_id)
        AS lines
    FROM order_360 o
)
SELECT order_id, gross_merchandise_value, discount_amount, shipping_revenue, refunded_amount, net_revenue,
    lines::DECIMAL(14,2) AS product_net_revenue, (net_revenue - lines)::DECIMAL(14,2) AS difference
FROM compared WHERE abs(net_revenue - lines) > 0.0001
