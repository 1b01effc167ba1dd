WITH sold AS (
    SELECT a.product_id, order_date AS metric_date, sum(quantity) AS units, count(DISTINCT a.order_id) AS orders,
        sum(line_gmv) AS gross, sum(line_net_revenue) AS net, sum(estimated_refunded_units) AS refunded
    FROM order_line_allocation a JOIN silver_order_items USING (order_item_id) GROUP BY ALL
), promoted AS (
    SELECT product_id, order_date AS metric_date, count(DISTINCT promotion_id) AS promotions
    FROM order_line_allocation JOIN silver_order_promotions USING (order_id) GROUP BY ALL
), stocked AS (
    SELECT product_id, snapshot_date AS metric_date, sum(available_quantity::DECIMAL(30,9)) AS available,
        sum(reserved_quantity::DECIMAL(30,9)) AS reserved
    FROM silver_inventory_snapshots GROUP BY ALL
), days AS (
    SELECT * FROM sold FULL JOIN stocked USING (product_id, metric_date)
    LEFT JOIN promoted USING (product_id, metric_date)
)
SELECT product_id, metric_date,
    (
        SELECT category_name FROM silver_product_categories c
        WHERE c.product_id = days.product_id AND metric_date::TIMESTAMP BETWEEN valid_from_utc AND valid_to_utc
        ORDER BY valid_from_utc DESC LIMIT 1
    ) AS active_category,
    coalesce(units, 0)::INT AS units_sold,
    coalesce(orders, 0)::INT AS order_count,
    coalesce(gross, 0)::DECIMAL(14,2) AS gross_revenue,
    coalesce(net, 0) AS net_revenue,
    round_even(round(coalesce(refunded, 0), 6), 0)::INT AS refunded_units,
    round(available)::INT AS available_inventory,
    round(reserved)::INT AS reserved_inventory,
    available = 0 AS stockout_flag,
    coalesce(promotions, 0)::INT AS promotion_count
FROM days
