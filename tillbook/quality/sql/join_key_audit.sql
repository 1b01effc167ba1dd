WITH parents AS (
    SELECT $text(order_id) AS order_id FROM raw_orders
), children (child_table, order_id) AS (
    SELECT 'raw_order_items', $text(order_id) FROM raw_order_items
    UNION ALL SELECT 'raw_order_promotions', $text(order_id) FROM raw_order_promotions
    UNION ALL SELECT 'raw_order_events', $text(payload.order_id) FROM raw_order_events
    UNION ALL SELECT 'raw_web_events', $text(order_id) FROM raw_web_events
), matched AS (
    SELECT *, (SELECT count(*) FROM parents WHERE order_id = children.order_id) AS matches,
        count(order_id) OVER (PARTITION BY child_table, order_id) AS siblings
    FROM children
)
SELECT child_table, count(matches) AS child_rows, count(matches) - count(order_id) AS null_keys,
    count(order_id) FILTER (WHERE matches = 0) AS orphan_rows,
    count(*) FILTER (WHERE matches > 1) AS multiplied_rows,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows,
    coalesce(max(siblings), 0) AS max_rows_per_key,
    multiplied_rows = 0 AS many_to_one
FROM (SELECT unnest(['raw_order_items', 'raw_order_promotions', 'raw_order_events', 'raw_web_events']) AS child_table)
LEFT JOIN matched USING (child_table)
GROUP BY child_table
