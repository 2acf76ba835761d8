-- Share of scrapes with the instance up, per day.
WITH one AS (
  SELECT instance, ts, max(value) AS value FROM metric_samples WHERE metric = 'pg_up' GROUP BY instance, ts
)
SELECT instance, CAST(ts AS DATE) AS day, count(*) AS n_samples, count(*) FILTER (WHERE value = 1) AS n_up,
       n_up / n_samples AS uptime
FROM one GROUP BY 1, 2
