-- Every spend figure with the reason it is rejected for, if any.
WITH typed AS (
    SELECT $date(spend_date) AS spend_date, $text(campaign_id) AS campaign_id, upper($text(channel)) AS channel,
        $money(spend_amount) AS spend_amount, $lineage()
    FROM raw_campaign_spend
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY spend_date, campaign_id, channel ORDER BY $last_copy_first()) > 1
        THEN 'duplicate_campaign_spend_key'
    WHEN spend_date IS NULL OR campaign_id IS NULL OR (spend_amount >= 0) IS NOT TRUE THEN 'invalid_campaign_spend'
    WHEN (channel IN (SELECT channel_id FROM silver_sales_channels)) IS NOT TRUE THEN 'invalid_channel_reference'
END AS rejection_reason
FROM typed
