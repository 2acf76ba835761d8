-- Every finished run becomes the next version of its model.
SELECT run_id, model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS INTEGER) AS version
FROM model_runs WHERE status = 'FINISHED'
