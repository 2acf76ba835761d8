-- Actual against predicted species for each model's Production version.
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
, r AS (SELECT * FROM measurement_rows WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
  AND petal_width IS NOT NULL AND NOT isnan(sepal_length) AND NOT isnan(sepal_width) AND NOT isnan(petal_length)
  AND NOT isnan(petal_width) AND species IS NOT NULL), s AS (
  SELECT r.idx, r.species, pw.model_name, pw.version, pw.class_label,
         pw.intercept + pw.coef[1] * r.sepal_length + pw.coef[2] * r.sepal_width
           + pw.coef[3] * r.petal_length + pw.coef[4] * r.petal_width AS score
  FROM r CROSS JOIN pw
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, idx ORDER BY score DESC, class_label) AS rk FROM s
), pred AS (SELECT idx, species, model_name, version, class_label AS prediction FROM ranked WHERE rk = 1)
SELECT model_name, species AS actual, prediction AS predicted, count(*) AS n FROM pred GROUP BY 1, 2, 3
