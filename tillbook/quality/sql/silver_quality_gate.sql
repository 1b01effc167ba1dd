WITH snapshots AS (
    SELECT (SELECT count(*) FROM silver_inventory_snapshots) AS counted,
        (SELECT count(*) FROM missing_inventory_snapshots) AS missing
), checks (check_name, actual, expected) AS (
    SELECT 'duplicate_orders', count(*) - count(DISTINCT order_id), 0 FROM silver_orders
    UNION ALL SELECT 'duplicate_order_items', count(*) - count(DISTINCT order_item_id), 0 FROM silver_order_items
    UNION ALL SELECT 'duplicate_payment_events', count(*) - count(DISTINCT event_id), 0 FROM silver_payment_events
    UNION ALL SELECT 'duplicate_refund_events', count(*) - count(DISTINCT event_id), 0 FROM silver_refund_events
    UNION ALL SELECT 'duplicate_return_events', count(*) - count(DISTINCT event_id), 0 FROM silver_return_events
    UNION ALL SELECT 'duplicate_support_events', count(*) - count(DISTINCT event_id), 0 FROM silver_support_events
    UNION ALL SELECT 'duplicate_web_events', count(*) - count(DISTINCT event_id), 0 FROM silver_web_events
    UNION ALL SELECT 'non_positive_quantity', count(*), 0 FROM silver_order_items WHERE quantity <= 0
    UNION ALL SELECT 'orphan_order_customer', count(*), 0
        FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL SELECT 'orphan_item_order', count(*), 0 FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'orphan_item_product', count(*), 0
        FROM silver_order_items ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'null_lineage', count(*), 0 FROM screened_records
        WHERE rejection_reason IS NULL AND (raw_record_id || run_id || source_file || source_row_number) IS NULL
    UNION ALL SELECT 'bronze_reconciliation', count(*), (SELECT count(*) FROM bronze_rows) FROM screened_records
    UNION ALL SELECT 'cancelled_but_captured', count(*), NULL FROM cancelled_but_captured
    UNION ALL SELECT 'missing_inventory_snapshots', missing, NULL FROM snapshots
    UNION ALL SELECT 'inventory_completeness', counted * 100000 // nullif(counted + missing, 0) * 0.001, NULL
        FROM snapshots
)
SELECT check_name, actual::DECIMAL(24,2) AS actual, expected::DECIMAL(24,2) AS expected,
    CASE WHEN expected IS NULL THEN 'INFO' WHEN actual = expected THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks
