-- Every web event with the reason it is rejected for, if any.
WITH checked AS (
    SELECT *, (
        event_id IS NOT NULL AND occurred_at_utc IS NOT NULL AND ingested_at_utc IS NOT NULL
        AND event_type IN ('PAGE_VIEW', 'ADD_TO_CART', 'PURCHASE')
    ) IS TRUE AS is_well_formed
    FROM typed_web_events
)
SELECT event_id, event_type, occurred_at_utc, ingested_at_utc, session_id, customer_id, order_id, campaign_id, channel,
    ingested_at_utc > occurred_at_utc AS is_late_arriving,
    (epoch_us(ingested_at_utc) - epoch_us(occurred_at_utc)) / 1e6 AS arrival_delay_seconds,
    raw_record_id, run_id, loaded_at, source_file, source_row_number,
    CASE
        WHEN NOT is_well_formed THEN 'invalid_event'
        WHEN row_number() OVER (
            PARTITION BY is_well_formed, event_id ORDER BY ingested_at_utc DESC, $last_copy_first()
        ) > 1 THEN 'duplicate_event_id'
        WHEN session_id IS NULL THEN 'missing_session_id'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM silver_customers)
            THEN 'invalid_customer_reference'
        WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders)
            THEN 'invalid_order_reference'
        WHEN (channel IN (SELECT channel_id FROM silver_sales_channels)) IS NOT TRUE THEN 'invalid_channel_reference'
    END AS rejection_reason
FROM checked
