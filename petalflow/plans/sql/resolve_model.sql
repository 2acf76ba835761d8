-- Highest version currently in Production per model.
WITH cur AS (
  SELECT model_name, version,
         arg_min(stage, (-epoch_us(changed_at), CASE WHEN stage = 'Production' THEN 0 ELSE 1 END, stage)) AS stage
  FROM stage_transitions GROUP BY model_name, version
)
SELECT model_name, CAST(max(version) FILTER (WHERE stage = 'Production') AS INTEGER) AS production_version,
       count(*) FILTER (WHERE stage = 'Production') AS n_production
FROM cur GROUP BY model_name
