SELECT run_id, metric_name, metric_value, timezone('UTC', reported_at) AS recorded_at
FROM run_reports
WHERE report_kind = 'metric' AND metric_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY reported_at DESC, report_id DESC) = 1
