WITH RECURSIVE faults AS (
    SELECT source_entity, raw_record_id, rejection_reason,
        source_entity || ':' || CASE source_entity
            WHEN 'cities' THEN city_id WHEN 'sales_channels' THEN channel_id WHEN 'stores' THEN store_id
            WHEN 'promotions' THEN promotion_id WHEN 'products' THEN product_id
            WHEN 'customers' THEN customer_id WHEN 'orders' THEN order_id
        END AS name,
        CASE regexp_extract(rejection_reason, '^invalid_(.*)_reference$', 1)
            WHEN 'city' THEN 'cities:' || city_id WHEN 'promotion' THEN 'promotions:' || promotion_id
            WHEN 'channel' THEN 'sales_channels:' || channel WHEN 'sales_channel' THEN 'sales_channels:' || sales_channel
            WHEN 'store' THEN 'stores:' || store_id WHEN 'location' THEN 'stores:' || location_id
            WHEN 'product' THEN 'products:' || product_id WHEN 'customer' THEN 'customers:' || customer_id
            WHEN 'order' THEN 'orders:' || order_id
        END AS parent
    FROM screened_fields WHERE NOT starts_with(rejection_reason, 'duplicate_')
), traced(source_entity, raw_record_id, rejection_reason, root_entity, root_record_id, root_reason, depth, parent) AS (
    SELECT source_entity, raw_record_id, rejection_reason, source_entity, raw_record_id, rejection_reason, 0, parent
    FROM faults
    UNION ALL
    SELECT t.source_entity, t.raw_record_id, t.rejection_reason,
        f.source_entity, f.raw_record_id, f.rejection_reason, depth + 1, f.parent
    FROM traced t JOIN faults f ON f.name = t.parent
), rooted AS (
    SELECT * EXCLUDE (parent) FROM traced QUALIFY depth = max(depth) OVER (PARTITION BY source_entity, raw_record_id)
)
SELECT *, count(*) OVER (PARTITION BY root_entity, root_record_id) AS root_total FROM rooted
