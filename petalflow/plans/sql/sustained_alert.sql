-- Down stretches lasting at least 60 seconds, with the time the alert fires.
WITH one AS (
  SELECT instance, ts, max(value) AS value FROM metric_samples WHERE metric = 'pg_up' GROUP BY instance, ts
), isl AS (
  SELECT *, sum(CASE WHEN value = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY instance ORDER BY ts) AS island FROM one
), down AS (
  SELECT *, min(ts) OVER (PARTITION BY instance, island) AS s FROM isl WHERE value = 0
)
SELECT instance, min(ts) AS stretch_start, min(ts) FILTER (WHERE ts >= s + INTERVAL 60 SECOND) AS fired_at,
       max(ts) AS stretch_end
FROM down GROUP BY instance, island HAVING max(ts) >= min(ts) + INTERVAL 60 SECOND
