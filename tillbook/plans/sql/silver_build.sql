WITH stored AS (
    SELECT CASE WHEN rejection_reason IS NULL THEN source_entity ELSE 'rejected_records' END AS table_name
    FROM screened_records
    UNION ALL SELECT state_table FROM current_states
    UNION ALL SELECT 'missing_inventory_snapshots' FROM missing_inventory_snapshots
), names AS (
    SELECT source_entity AS table_name FROM expected_files
    UNION ALL SELECT unnest([
        'payment_state', 'refund_state', 'return_state', 'support_state', 'missing_inventory_snapshots',
        'rejected_records'
    ])
)
SELECT table_name, count(stored.table_name) AS row_count FROM names LEFT JOIN stored USING (table_name) GROUP BY ALL
