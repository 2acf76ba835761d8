-- Share of each predicted class per model and hour, each request counted once at its first receipt.
WITH r AS (
  SELECT request_id, min(received_at) AS received_at,
         arg_min({'model_name': model_name, 'version': version, 'features': features}, received_at) AS b
  FROM score_requests GROUP BY request_id
), r2 AS (SELECT request_id, received_at, b.model_name AS model_name, b.version AS version, b.features AS features FROM r)
, cur AS (
  SELECT model_name, version,
         arg_min(stage, (-epoch_us(changed_at), CASE WHEN stage = 'Production' THEN 0 ELSE 1 END, stage)) AS stage
  FROM stage_transitions GROUP BY model_name, version
), prod AS (
  SELECT model_name, max(version) FILTER (WHERE stage = 'Production') AS pv FROM cur GROUP BY model_name
), w AS (
  SELECT DISTINCT model_name, version, class_label, intercept, coef FROM model_weights
), known AS (
  SELECT DISTINCT w.model_name, w.version FROM w JOIN (SELECT DISTINCT model_name, version FROM stage_transitions) s
    USING (model_name, version)
), a AS (
  SELECT r.*, r.model_name IS NOT NULL AND r.features IS NOT NULL AND len(r.features) = 4
           AND len(list_filter(r.features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS good,
         coalesce(r.version, prod.pv) AS want
  FROM r2 r LEFT JOIN prod ON r.model_name = prod.model_name
), s AS (
  SELECT a.*, known.version AS kv FROM a LEFT JOIN known ON a.model_name = known.model_name AND a.want = known.version
), sc AS (
  SELECT s.request_id, s.received_at, w.class_label,
         w.intercept + w.coef[1] * s.features[1] + w.coef[2] * s.features[2]
           + w.coef[3] * s.features[3] + w.coef[4] * s.features[4] AS score
  FROM s JOIN w ON s.good AND s.kv IS NOT NULL AND w.model_name = s.model_name AND w.version = s.kv
), best AS (
  SELECT request_id, received_at, class_label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, received_at ORDER BY score DESC, class_label) AS rk FROM sc)
  WHERE rk = 1
), answered AS (
  SELECT s.request_id, s.received_at, s.model_name,
         CASE WHEN NOT s.good THEN 'bad_input' WHEN s.kv IS NULL THEN 'model_not_found' ELSE 'ok' END AS status,
         CASE WHEN s.good AND s.kv IS NOT NULL THEN CAST(s.kv AS INTEGER) END AS version_used,
         CASE WHEN s.good AND s.kv IS NOT NULL THEN best.prediction END AS prediction
  FROM s LEFT JOIN best USING (request_id, received_at)
)
, c AS (
  SELECT model_name, date_trunc('hour', received_at) AS hour, prediction, count(*) AS n
  FROM answered WHERE status = 'ok' GROUP BY ALL
)
SELECT model_name, hour, prediction, n, n / sum(n) OVER (PARTITION BY model_name, hour) AS share FROM c
