SELECT campaign_id, date_trunc('hour', occurred_at_utc) AS hour_start,
    count(DISTINCT event_id) FILTER (WHERE event_type = 'PAGE_VIEW') AS page_views,
    count(DISTINCT event_id) FILTER (WHERE event_type = 'ADD_TO_CART') AS cart_additions,
    count(DISTINCT event_id) FILTER (WHERE event_type = 'PURCHASE') AS purchases
FROM typed_web_events
WHERE campaign_id IS NOT NULL AND occurred_at_utc IS NOT NULL
GROUP BY ALL HAVING page_views + cart_additions + purchases > 0
