WITH starts AS (
    SELECT product_id, metric_date AS start_date FROM stockout_product_days d
    WHERE NOT EXISTS (SELECT 1 FROM stockout_product_days
        WHERE product_id = d.product_id AND metric_date = d.metric_date - 1)
), ends AS (
    SELECT product_id, metric_date FROM stockout_product_days d
    WHERE NOT EXISTS (SELECT 1 FROM stockout_product_days
        WHERE product_id = d.product_id AND metric_date = d.metric_date + 1)
), spells AS (
    SELECT product_id, start_date, min(metric_date) AS end_date
    FROM starts JOIN ends USING (product_id) WHERE metric_date >= start_date GROUP BY ALL
)
SELECT *, (end_date - start_date + 1)::INT AS spell_days,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM silver_inventory_snapshots
                WHERE product_id = spells.product_id AND snapshot_date = end_date + 1
        ) THEN 'restocked'
        ELSE 'no_snapshot'
    END AS ended_by
FROM spells
