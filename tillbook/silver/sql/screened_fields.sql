-- Every bronze record of the 19 sources with its cleaned fields and its verdict.
SELECT * FROM screened_order_events
UNION ALL BY NAME SELECT 'cities' AS source_entity, * FROM screened_cities
UNION ALL BY NAME SELECT 'sales_channels' AS source_entity, * FROM screened_sales_channels
UNION ALL BY NAME SELECT 'stores' AS source_entity, * FROM screened_stores
UNION ALL BY NAME SELECT 'promotions' AS source_entity, * FROM screened_promotions
UNION ALL BY NAME SELECT 'products' AS source_entity, * FROM screened_products
UNION ALL BY NAME SELECT 'customers' AS source_entity, * FROM screened_customers
UNION ALL BY NAME SELECT 'orders' AS source_entity, * FROM screened_orders
UNION ALL BY NAME SELECT 'order_items' AS source_entity, * FROM screened_order_items
UNION ALL BY NAME SELECT 'order_promotions' AS source_entity, * FROM screened_order_promotions
UNION ALL BY NAME SELECT 'web_events' AS source_entity, * FROM screened_web_events
UNION ALL BY NAME SELECT 'inventory_snapshots' AS source_entity, * FROM screened_inventory_snapshots
UNION ALL BY NAME SELECT 'campaign_spend' AS source_entity, * FROM screened_campaign_spend
UNION ALL BY NAME SELECT 'product_categories' AS source_entity, * FROM screened_product_categories
UNION ALL BY NAME SELECT 'customer_profiles' AS source_entity, * FROM screened_customer_profiles
UNION ALL BY NAME SELECT 'customer_addresses' AS source_entity, * FROM screened_customer_addresses
