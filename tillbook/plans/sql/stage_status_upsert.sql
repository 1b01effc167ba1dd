SELECT run_id, stage_name, status,
    first_value(CASE WHEN status = 'RUNNING' THEN reported_at END) OVER in_order AS started_at,
    max(CASE WHEN status IN ('SUCCESS', 'FAILED') THEN reported_at END) OVER in_order AS finished_at,
    left(error_message, 5000) AS error_message, reported_at AS updated_at
FROM (SELECT * REPLACE (timezone('UTC', reported_at) AS reported_at) FROM run_reports)
WHERE report_kind = 'stage' AND stage_name IS NOT NULL AND status IS NOT NULL
WINDOW in_order AS (PARTITION BY run_id, stage_name ORDER BY reported_at, report_id)
QUALIFY lead(report_id) OVER in_order IS NULL
