WITH required(event_type, step) AS (VALUES
    ('PAYMENT_CAPTURED', 'PAYMENT_AUTHORIZED'), ('REFUND_COMPLETED', 'REFUND_ISSUED'),
    ('RETURN_RECEIVED', 'RETURN_REQUESTED'), ('RETURN_CLOSED', 'RETURN_RECEIVED'),
    ('SUPPORT_TICKET_CLOSED', 'SUPPORT_TICKET_CREATED')
), accepted AS (
    SELECT *, CASE source_entity
        WHEN 'payment_events' THEN payment_id WHEN 'refund_events' THEN refund_id
        WHEN 'return_events' THEN return_id ELSE ticket_id
    END AS entity_id
    FROM screened_order_events WHERE rejection_reason IS NULL
), stepped AS (
    SELECT own.*, (
        SELECT min(occurred_at_utc) FROM accepted WHERE entity_id = own.entity_id AND event_type = step
    ) AS not_before_utc
    FROM accepted own JOIN required USING (event_type)
), issues AS (
    SELECT *, if(not_before_utc IS NULL, 'missing_step', 'before_previous_step') AS issue
    FROM stepped WHERE (occurred_at_utc >= not_before_utc) IS NOT TRUE
    UNION ALL
    SELECT accepted.*, ordered_at_utc, 'before_order'
    FROM accepted JOIN silver_orders USING (order_id) WHERE occurred_at_utc < ordered_at_utc
)
SELECT source_entity, event_id, issue, entity_id, event_type, order_id, occurred_at_utc, not_before_utc FROM issues
