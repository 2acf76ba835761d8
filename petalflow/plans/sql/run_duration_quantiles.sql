-- Nearest-rank median and 90th percentile of training time per model.
SELECT model_name, count(*) AS n,
       quantile_disc(epoch_us(ended_at) - epoch_us(started_at), 0.5) / 1e6 AS p50_seconds,
       quantile_disc(epoch_us(ended_at) - epoch_us(started_at), 0.9) / 1e6 AS p90_seconds
FROM model_runs WHERE status = 'FINISHED' AND ended_at IS NOT NULL GROUP BY model_name
