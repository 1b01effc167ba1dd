WITH marked AS (
    SELECT *, occurred_at_utc > lag(occurred_at_utc) OVER (PARTITION BY session_id ORDER BY occurred_at_utc)
        + INTERVAL 30 MINUTE AS follows_pause
    FROM typed_web_events WHERE session_id IS NOT NULL AND event_id IS NOT NULL AND occurred_at_utc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE follows_pause) OVER (PARTITION BY session_id ORDER BY occurred_at_utc) AS visit
    FROM marked
)
SELECT session_id, min(occurred_at_utc) AS visit_start, max(occurred_at_utc) AS visit_end,
    count(DISTINCT event_id) AS event_count, coalesce(bool_or(event_type = 'PURCHASE'), false) AS purchased
FROM numbered GROUP BY session_id, visit
