-- Accuracy of each finished run, unrounded and rounded half-up to five decimals.
SELECT run_id, model_name, n_correct / n_total AS accuracy,
       ((200000 * CAST(n_correct AS BIGINT) + n_total) // (2 * CAST(n_total AS BIGINT))) / 100000 AS accuracy_5
FROM model_runs WHERE status = 'FINISHED' AND n_correct IS NOT NULL AND n_total > 0
