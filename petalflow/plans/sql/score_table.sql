-- Species predicted for every training row by the Production version of iris_logreg.
WITH cur AS (
  SELECT model_name, version,
         arg_min(stage, (-epoch_us(changed_at), CASE WHEN stage = 'Production' THEN 0 ELSE 1 END, stage)) AS stage
  FROM stage_transitions GROUP BY model_name, version
), prod AS (
  SELECT model_name, max(version) FILTER (WHERE stage = 'Production') AS version FROM cur GROUP BY model_name
), w AS (
  SELECT DISTINCT model_name, version, class_label, intercept, coef FROM model_weights
), pw AS (
  SELECT w.* FROM w JOIN prod USING (model_name, version)
)
, s AS (
  SELECT r.idx, pw.version, pw.class_label,
         pw.intercept + pw.coef[1] * r.sepal_length + pw.coef[2] * r.sepal_width
           + pw.coef[3] * r.petal_length + pw.coef[4] * r.petal_width AS score,
         r.sepal_length IS NOT NULL AND r.sepal_width IS NOT NULL AND r.petal_length IS NOT NULL AND r.petal_width IS NOT NULL
           AND NOT isnan(r.sepal_length) AND NOT isnan(r.sepal_width) AND NOT isnan(r.petal_length) AND NOT isnan(r.petal_width) AS ok
  FROM measurement_rows r CROSS JOIN (SELECT * FROM pw WHERE model_name = 'iris_logreg') pw
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY idx ORDER BY score DESC, class_label) AS rk FROM s
)
SELECT idx, CAST(version AS INTEGER) AS version, CASE WHEN ok THEN class_label END AS prediction FROM ranked WHERE rk = 1
