SELECT CASE WHEN campaign_id IS NULL THEN 'all' ELSE 'campaign' END AS scope, coalesce(campaign_id, '') AS campaign_id,
    count(*) AS event_count, count(DISTINCT session_id) AS sessions, count(DISTINCT customer_id) AS customers
FROM silver_web_events e WHERE e.campaign_id IS NOT NULL
GROUP BY ROLLUP (e.campaign_id) HAVING count(*) > 0
