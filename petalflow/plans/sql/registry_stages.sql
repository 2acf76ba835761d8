-- Current stage of each model version: latest change, Production winning a tie, then alphabetical.
SELECT model_name, version,
       arg_min(stage, (-epoch_us(changed_at), CASE WHEN stage = 'Production' THEN 0 ELSE 1 END, stage)) AS stage,
       max(changed_at) AS since
FROM stage_transitions GROUP BY model_name, version
