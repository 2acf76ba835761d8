-- Five-minute buckets per series: count (NaN included), and mean, min, max of non-NaN values.
WITH one AS (
  SELECT metric, instance, metric_name, ts, max(value) AS value FROM metric_samples GROUP BY ALL
)
SELECT metric, instance, metric_name, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS n,
       avg(value) FILTER (WHERE NOT isnan(value)) AS avg_value,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value
FROM one GROUP BY ALL
