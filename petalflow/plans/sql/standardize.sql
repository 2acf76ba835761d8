-- Each measure of the complete rows scaled to zero mean and unit population deviation.
WITH r AS (
  SELECT * FROM measurement_rows
  WHERE idx IS NOT NULL AND created_at IS NOT NULL AND species IS NOT NULL
    AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
    AND NOT isnan(sepal_length) AND NOT isnan(sepal_width) AND NOT isnan(petal_length) AND NOT isnan(petal_width)
), s AS (
  SELECT avg(sepal_length) AS m1, stddev_pop(sepal_length) AS s1, avg(sepal_width) AS m2, stddev_pop(sepal_width) AS s2,
         avg(petal_length) AS m3, stddev_pop(petal_length) AS s3, avg(petal_width) AS m4, stddev_pop(petal_width) AS s4 FROM r
)
SELECT idx,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (sepal_length - m1) / s1 END AS sepal_length,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (sepal_width - m2) / s2 END AS sepal_width,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (petal_length - m3) / s3 END AS petal_length,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (petal_width - m4) / s4 END AS petal_width
FROM r, s
