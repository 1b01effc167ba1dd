SELECT $text(event_id) AS event_id, upper($text(event_type)) AS event_type,
    $time(occurred_at_utc) AS occurred_at_utc, $time(ingested_at_utc) AS ingested_at_utc,
    $text(session_id) AS session_id, $text(customer_id) AS customer_id, $text(order_id) AS order_id,
    $text(campaign_id) AS campaign_id, upper($text(channel)) AS channel, $lineage()
FROM raw_web_events
