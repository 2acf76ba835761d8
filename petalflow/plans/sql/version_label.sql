-- Build number and head.yyww.bN label of every run.
WITH b AS (
  SELECT run_id, model_name, started_at,
         row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS build
  FROM model_runs
)
SELECT run_id, model_name, build,
       '1.' || strftime(started_at, '%y%U') || '.b' || build AS version_label,
       'model_v1.' || strftime(started_at, '%y%U') || '.b' || build AS run_name
FROM b
