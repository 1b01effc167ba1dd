SELECT run_id, trigger_id, status, stage_name AS current_stage,
    first_value(CASE WHEN status = 'RUNNING' THEN reported_at END) OVER in_order AS started_at,
    max(CASE WHEN status IN ('SUCCESS', 'FAILED') THEN reported_at END) OVER in_order AS finished_at,
    error_message, reported_at AS updated_at
FROM (SELECT * REPLACE (timezone('UTC', reported_at) AS reported_at) FROM run_reports)
WHERE report_kind = 'run' AND status IS NOT NULL
WINDOW in_order AS (PARTITION BY run_id ORDER BY reported_at, report_id)
QUALIFY lead(report_id) OVER in_order IS NULL
