SELECT campaign_id, sum(campaign_spend)::DECIMAL(24,2) AS campaign_spend,
    sum(net_revenue)::DECIMAL(24,2) AS net_revenue,
    CASE WHEN sum(campaign_spend) > 0 THEN sum(net_revenue)::DOUBLE / sum(campaign_spend) END AS roas
FROM channel_campaign_daily GROUP BY ALL
