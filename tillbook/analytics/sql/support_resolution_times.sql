WITH tickets AS (
    SELECT reason, current_status, CASE WHEN current_status = 'SUPPORT_TICKET_CLOSED' THEN (
        SELECT epoch_us(status_occurred_at_utc) - epoch_us(min(occurred_at_utc)) FROM silver_support_events
        WHERE ticket_id = entity_id AND event_type = 'SUPPORT_TICKET_CREATED'
    ) / 3.6e9 END AS hours
    FROM current_states WHERE state_table = 'support_state'
)
SELECT reason, count(*) AS tickets, count(*) FILTER (WHERE current_status = 'SUPPORT_TICKET_CREATED') AS open_tickets,
    count(hours) AS timed_tickets, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM tickets GROUP BY ALL
