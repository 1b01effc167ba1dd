WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM silver_inventory_snapshots
)
SELECT * FROM (SELECT DISTINCT product_id, location_id FROM silver_inventory_snapshots), calendar
EXCEPT
SELECT product_id, location_id, snapshot_date FROM silver_inventory_snapshots
