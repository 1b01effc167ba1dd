-- The typed fields of the payment, refund, return and support events, and whether each is well formed.
WITH typed AS (
    SELECT regexp_extract(source_file, '(?:^|[/\\])((?:payment|refund|return|support)_events)\.json$', 1)
        AS source_entity,
        $text(event_id) AS event_id, upper($text(event_type)) AS event_type,
        $time(occurred_at_utc) AS occurred_at_utc, $time(ingested_at_utc) AS ingested_at_utc,
        $text(payload.payment_id) AS payment_id, $text(payload.refund_id) AS refund_id,
        $text(payload.return_id) AS return_id, $text(payload.ticket_id) AS ticket_id,
        $text(payload.customer_id) AS customer_id, $text(payload.order_id) AS order_id,
        $money(payload.amount) AS amount, lower($text(payload.reason)) AS reason, $lineage()
    FROM raw_order_events
)
SELECT *,
    CASE source_entity
        WHEN 'payment_events' THEN payment_id WHEN 'refund_events' THEN refund_id
        WHEN 'return_events' THEN return_id ELSE ticket_id
    END AS entity_id,
    (event_id IS NOT NULL AND occurred_at_utc IS NOT NULL AND ingested_at_utc IS NOT NULL AND CASE source_entity
        WHEN 'payment_events' THEN event_type IN ('PAYMENT_AUTHORIZED', 'PAYMENT_CAPTURED', 'PAYMENT_FAILED')
        WHEN 'refund_events' THEN event_type IN ('REFUND_ISSUED', 'REFUND_COMPLETED')
        WHEN 'return_events' THEN event_type IN ('RETURN_REQUESTED', 'RETURN_RECEIVED', 'RETURN_CLOSED')
        ELSE event_type IN ('SUPPORT_TICKET_CREATED', 'SUPPORT_TICKET_CLOSED')
    END) IS TRUE AS is_well_formed
FROM typed WHERE source_entity <> ''
