-- Runs by outcome per model and day, with the failure rate of completed runs.
SELECT model_name, CAST(started_at AS DATE) AS day, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
       CASE WHEN n_finished + n_failed > 0 THEN n_failed / (n_finished + n_failed) END AS failure_rate
FROM model_runs GROUP BY 1, 2
