-- Share of injected drift readings per load hour.
SELECT date_trunc('hour', created_at) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(
          (sepal_length = 5.1 AND sepal_width = 3.5 AND petal_length = 1.4 AND petal_width = 0.2 AND species = 'setosa')
       OR (sepal_length = 15.0 AND sepal_width = 5.0 AND petal_length = 20.0 AND petal_width = 7.5 AND species = 'versicolor')
       OR (sepal_length = 29.7 AND sepal_width = 9.9 AND petal_length = 39.9 AND petal_width = 14.9 AND species = 'virginica'),
       false)) AS n_drift,
       n_drift / n_rows AS drift_share
FROM measurement_rows GROUP BY 1
