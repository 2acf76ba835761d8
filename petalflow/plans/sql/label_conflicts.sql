-- Identical measurements labelled with more than one species.
SELECT sepal_length, sepal_width, petal_length, petal_width, count(*) AS n_rows,
       list_sort(list(DISTINCT species)) AS species
FROM measurement_rows
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
  AND NOT isnan(sepal_length) AND NOT isnan(sepal_width) AND NOT isnan(petal_length) AND NOT isnan(petal_width)
  AND species IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT species) >= 2
