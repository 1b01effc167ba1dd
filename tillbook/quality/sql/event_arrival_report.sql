WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM accepted_events other
        WHERE other.source_entity = e.source_entity AND other.entity_id = e.entity_id
            AND other.ingested_at_utc < e.ingested_at_utc AND other.occurred_at_utc > e.occurred_at_utc
    ) AS is_overtaken
    FROM accepted_events e
)
SELECT source_entity, occurred_at_utc::DATE AS event_date, count(*) AS event_count,
    count(*) FILTER (WHERE arrival_delay_seconds > 0) AS late_events,
    count(*) FILTER (WHERE arrival_delay_seconds < 0) AS early_events,
    count(*) FILTER (WHERE is_overtaken) AS out_of_order_events,
    max(arrival_delay_seconds) AS max_delay_seconds, max(ingested_at_utc) AS last_ingested_at
FROM marked GROUP BY ALL
