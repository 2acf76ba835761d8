-- Rows with no null in any column and no NaN measure.
SELECT * FROM measurement_rows
WHERE idx IS NOT NULL AND created_at IS NOT NULL AND species IS NOT NULL
  AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
  AND NOT isnan(sepal_length) AND NOT isnan(sepal_width) AND NOT isnan(petal_length) AND NOT isnan(petal_width)
