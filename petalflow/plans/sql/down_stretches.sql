-- Maximal runs of consecutive down samples per instance.
WITH one AS (
  SELECT instance, ts, max(value) AS value FROM metric_samples WHERE metric = 'pg_up' GROUP BY instance, ts
), isl AS (
  SELECT *, sum(CASE WHEN value = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY instance ORDER BY ts) AS island FROM one
)
SELECT instance, min(ts) AS start, max(ts) AS "end", count(*) AS n_samples,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM isl WHERE value = 0 GROUP BY instance, island
