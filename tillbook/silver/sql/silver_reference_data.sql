SELECT source_entity, entity_id, entity_name, country, store_city_id, kind, discount_rate, start_date, end_date,
    raw_record_id, run_id, source_file, source_row_number
FROM (
    SELECT 'cities' AS source_entity, city_id AS entity_id, city_name AS entity_name, * FROM silver_cities
    UNION ALL BY NAME
    SELECT 'sales_channels' AS source_entity, channel_id AS entity_id, channel_name AS entity_name, *
    FROM silver_sales_channels
    UNION ALL BY NAME
    SELECT 'stores' AS source_entity, store_id AS entity_id, store_name AS entity_name, city_id AS store_city_id,
        location_type AS kind, *
    FROM silver_stores
    UNION ALL BY NAME
    SELECT 'promotions' AS source_entity, promotion_id AS entity_id, promotion_code AS entity_name,
        promotion_type AS kind, *
    FROM silver_promotions
)
