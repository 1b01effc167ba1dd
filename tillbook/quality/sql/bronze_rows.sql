-- The lineage of all rows of the nine bronze tables.
SELECT $lineage(), raw_payload IS NULL AS lacks_payload FROM reference_records
UNION ALL SELECT $lineage(), raw_payload IS NULL FROM master_records
UNION ALL SELECT $lineage(), false FROM raw_orders
UNION ALL SELECT $lineage(), false FROM raw_order_items
UNION ALL SELECT $lineage(), false FROM raw_order_promotions
UNION ALL SELECT $lineage(), false FROM raw_order_events
UNION ALL SELECT $lineage(), false FROM raw_web_events
UNION ALL SELECT $lineage(), false FROM raw_inventory
UNION ALL SELECT $lineage(), false FROM raw_campaign_spend
