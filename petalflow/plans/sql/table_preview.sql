-- The five rows with the smallest idx.
SELECT * FROM measurement_rows ORDER BY idx LIMIT 5
