WITH reports AS (
    SELECT *, status = 'RUNNING' AND lag(status) OVER history IS DISTINCT FROM 'RUNNING' AS starts,
        lead(status) OVER history IS NULL AS is_last,
        bool_or(status = 'FAILED') OVER (PARTITION BY run_id, stage_name) AS failed,
        lead(nullif(status, 'RUNNING') IGNORE NULLS) OVER history AS outcome,
        lead(if(status = 'RUNNING', NULL, epoch_us(reported_at)) IGNORE NULLS) OVER history AS ended
    FROM run_reports
    WHERE report_kind = 'stage' AND stage_name IS NOT NULL AND status IN ('RUNNING', 'SUCCESS', 'FAILED')
    WINDOW history AS (PARTITION BY run_id, stage_name ORDER BY reported_at, report_id)
), timed AS (
    SELECT *, if(starts AND outcome = 'SUCCESS', (ended - epoch_us(reported_at)) / 1e6, NULL) AS seconds FROM reports
)
SELECT stage_name, count(*) FILTER (is_last) AS runs, count(*) FILTER (is_last AND failed) AS failed_runs,
    count(*) FILTER (is_last AND failed AND status = 'SUCCESS') AS recovered_runs,
    count(*) FILTER (starts) AS attempts, count(*) FILTER (starts AND outcome = 'FAILED') AS failed_attempts,
    count(*) FILTER (starts AND outcome IS NULL) AS open_attempts,
    quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds
FROM timed GROUP BY ALL
