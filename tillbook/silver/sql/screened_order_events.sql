-- Every payment, refund, return and support event with the reason it is rejected for, if any.
SELECT *, ingested_at_utc > occurred_at_utc AS is_late_arriving,
    (epoch_us(ingested_at_utc) - epoch_us(occurred_at_utc)) / 1e6 AS arrival_delay_seconds,
    CASE
        WHEN NOT is_well_formed THEN 'invalid_event'
        WHEN row_number() OVER (
            PARTITION BY source_entity, is_well_formed, event_id ORDER BY ingested_at_utc DESC, $last_copy_first()
        ) > 1 THEN 'duplicate_event_id'
        WHEN source_entity = 'payment_events' AND (payment_id IS NULL OR (amount >= 0) IS NOT TRUE)
            THEN 'invalid_payment_event'
        WHEN source_entity = 'refund_events' AND (refund_id IS NULL OR (amount >= 0) IS NOT TRUE)
            THEN 'invalid_refund_event'
        WHEN source_entity = 'return_events' AND return_id IS NULL THEN 'missing_return_id'
        WHEN source_entity = 'support_events' AND ticket_id IS NULL THEN 'missing_ticket_id'
        WHEN source_entity = 'support_events'
            AND (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE
            THEN 'invalid_customer_reference'
        WHEN source_entity = 'support_events' AND order_id IS NULL THEN NULL
        WHEN (order_id IN (SELECT order_id FROM silver_orders)) IS NOT TRUE THEN 'invalid_order_reference'
    END AS rejection_reason
FROM typed_order_events
