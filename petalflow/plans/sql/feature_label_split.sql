-- Feature array and label of each complete row; labels numbered alphabetically from 0.
WITH r AS (
  SELECT * FROM measurement_rows
  WHERE idx IS NOT NULL AND created_at IS NOT NULL AND species IS NOT NULL
    AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
    AND NOT isnan(sepal_length) AND NOT isnan(sepal_width) AND NOT isnan(petal_length) AND NOT isnan(petal_width)
)
SELECT idx, [sepal_length, sepal_width, petal_length, petal_width] AS features, species AS label,
       CAST(dense_rank() OVER (ORDER BY species) - 1 AS INTEGER) AS label_index
FROM r
