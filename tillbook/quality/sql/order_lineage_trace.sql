WITH behind (source_entity, raw_record_id, order_id) AS (
    SELECT 'orders', raw_record_id, order_id FROM silver_orders
    UNION ALL SELECT 'order_items', raw_record_id, order_id FROM silver_order_items
    UNION ALL SELECT 'order_promotions', raw_record_id, order_id FROM silver_order_promotions
    UNION ALL SELECT replace(state_table, '_state', '_events'), raw_record_id, order_id
        FROM current_states WHERE state_table <> 'support_state'
)
SELECT source_entity, raw_record_id, order_id, order_date, run_id, loaded_at, source_file, source_row_number
FROM behind JOIN order_360 USING (order_id) JOIN screened_records USING (source_entity, raw_record_id)
