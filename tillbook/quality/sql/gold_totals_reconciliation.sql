WITH totals (metric, total) AS (
    SELECT 'silver_orders', count(*) FROM silver_orders
    UNION ALL SELECT 'gold_order_360', count(*) FROM order_360
    UNION ALL SELECT 'order_360_total_gmv', sum(gross_merchandise_value) FROM order_360
    UNION ALL SELECT 'order_360_total_net_revenue', sum(net_revenue) FROM order_360
    UNION ALL SELECT 'order_360_refunded_amount', sum(refunded_amount) FROM order_360
    UNION ALL SELECT 'orders_with_lines_net_revenue', sum(net_revenue) FROM order_360 WHERE item_count > 0
    UNION ALL SELECT 'product_daily_total_gross', sum(gross_revenue) FROM product_daily
    UNION ALL SELECT 'product_daily_total_net_revenue', sum(net_revenue)::DECIMAL(24,2) FROM product_daily
    UNION ALL SELECT 'executive_total_net_revenue', sum(net_revenue) FROM executive_kpis_daily
    UNION ALL SELECT 'completed_refund_amount', sum(amount) FROM current_states
        WHERE current_status = 'REFUND_COMPLETED'
)
SELECT metric, coalesce(total, 0)::DECIMAL(24,2) AS total FROM totals
