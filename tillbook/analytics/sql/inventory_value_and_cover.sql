WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS metric_date
    FROM silver_inventory_snapshots
), counts AS (
    SELECT * FROM silver_inventory_snapshots JOIN days ON snapshot_date <= metric_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id, location_id, metric_date)
), stock AS (
    SELECT product_id, metric_date, count(*) AS locations,
        count(*) FILTER (snapshot_date < metric_date) AS carried_locations,
        sum(available_quantity) AS available_quantity, sum(available_quantity * unit_cost) AS stock_value
    FROM counts GROUP BY ALL
), sold AS (
    SELECT stock.*, coalesce(sum(units_sold), 0)::BIGINT AS units_last_7_days
    FROM stock LEFT JOIN product_daily sales
        ON sales.product_id = stock.product_id AND stock.metric_date - sales.metric_date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT *, 7 * available_quantity / nullif(units_last_7_days, 0) AS days_of_cover FROM sold
