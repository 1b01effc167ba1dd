SELECT sales_channel, campaign_id, sum(attributed_orders)::BIGINT AS attributed_orders
FROM channel_campaign_daily GROUP BY ALL
