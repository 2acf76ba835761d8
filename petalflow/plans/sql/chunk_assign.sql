-- Chunks of 5,000 rows in idx order.
SELECT idx, (row_number() OVER (ORDER BY idx) - 1) // 5000 AS chunk,
       CAST((row_number() OVER (ORDER BY idx) - 1) % 5000 AS INTEGER) AS position
FROM measurement_rows
