-- Round trip through keys row:0, row:1, ...: every row back in idx order, NaN measures as null.
SELECT row_number() OVER (ORDER BY idx) - 1 AS position, idx,
       CASE WHEN isnan(sepal_length) THEN NULL ELSE sepal_length END AS sepal_length,
       CASE WHEN isnan(sepal_width) THEN NULL ELSE sepal_width END AS sepal_width,
       CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END AS petal_length,
       CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END AS petal_width, species
FROM measurement_rows
