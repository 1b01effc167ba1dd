WITH fills AS (
    SELECT 'order_360' AS table_name, *
    FROM (SELECT {total: count(1), filled: count(COLUMNS(*)), type: typeof(min(COLUMNS(*)))} FROM order_360)
    UNPIVOT (fill FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_daily' AS table_name, *
    FROM (SELECT {total: count(1), filled: count(COLUMNS(*)), type: typeof(min(COLUMNS(*)))} FROM customer_daily)
    UNPIVOT (fill FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_daily' AS table_name, *
    FROM (SELECT {total: count(1), filled: count(COLUMNS(*)), type: typeof(min(COLUMNS(*)))} FROM product_daily)
    UNPIVOT (fill FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'channel_campaign_daily' AS table_name, *
    FROM (SELECT {total: count(1), filled: count(COLUMNS(*)), type: typeof(min(COLUMNS(*)))}
        FROM channel_campaign_daily)
    UNPIVOT (fill FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'executive_kpis_daily' AS table_name, *
    FROM (SELECT {total: count(1), filled: count(COLUMNS(*)), type: typeof(min(COLUMNS(*)))} FROM executive_kpis_daily)
    UNPIVOT (fill FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    CASE
        WHEN fill.filled = 0 THEN 'categorical'
        WHEN regexp_matches(fill.type || column_name, '(?i)date|time') THEN 'date'
        WHEN regexp_matches(fill.type, 'INT|DECIMAL|DOUBLE') THEN 'numeric'
        ELSE 'categorical'
    END AS column_class,
    fill.total AS row_count, fill.filled AS non_null_count
FROM fills
