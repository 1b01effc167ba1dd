-- The 19 sources and the path each is delivered under.
SELECT name AS source_entity, 'operational/' || name || '.json' AS path
FROM unnest([
    'sales_channels', 'stores', 'promotions', 'products', 'product_categories', 'customers', 'customer_profiles',
    'customer_addresses', 'orders', 'order_items', 'order_promotions'
]) AS names (name)
UNION ALL SELECT kind || '_events', 'events/' || kind || '_events.json'
    FROM unnest(['payment', 'refund', 'return', 'support', 'web']) AS kinds (kind)
UNION ALL SELECT 'cities', 'reference/city_reference.json'
UNION ALL SELECT 'inventory_snapshots', 'inventory/inventory_snapshots.csv'
UNION ALL SELECT 'campaign_spend', 'reference/campaign_spend.csv'
