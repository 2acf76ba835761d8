-- 0-based position of each row in idx order.
SELECT idx, row_number() OVER (ORDER BY idx) - 1 AS ordinal FROM measurement_rows
