-- Pairs of consecutive scrape times more than 30 seconds apart.
WITH t AS (SELECT DISTINCT metric, instance, metric_name, ts FROM metric_samples),
p AS (
  SELECT metric, instance, metric_name, ts AS gap_start,
         lead(ts) OVER (PARTITION BY metric, instance, metric_name ORDER BY ts) AS gap_end FROM t
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE (epoch_us(gap_end) - epoch_us(gap_start)) > 30000000
