-- Latest sample of every series; at one ts the largest value wins (NaN largest).
SELECT metric, instance, metric_name, max(ts) AS ts, arg_max(value, (ts, value)) AS value
FROM metric_samples GROUP BY metric, instance, metric_name
