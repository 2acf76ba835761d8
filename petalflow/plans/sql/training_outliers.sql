-- Quartiles by rank per species and measure, then every value beyond three quartile ranges.
WITH vals AS (
    SELECT idx, species, k, [sepal_length, sepal_width, petal_length, petal_width][k] AS x
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM measurement_rows WHERE species IS NOT NULL)
), known AS (
    SELECT * FROM vals WHERE x IS NOT NULL AND NOT isnan(x)
), ranked AS (
    SELECT species, k, x, row_number() OVER (PARTITION BY species, k ORDER BY x) AS r, count(*) OVER (PARTITION BY species, k) AS n FROM known
), quartiles AS (
    SELECT species, k, min(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, min(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM ranked GROUP BY species, k
)
SELECT idx, species, list(['sepal_length', 'sepal_width', 'petal_length', 'petal_width'][k] ORDER BY k) AS measures
FROM known JOIN quartiles USING (species, k)
WHERE x < q1 - 3 * (q3 - q1) - 0.000001 OR x > q3 + 3 * (q3 - q1) + 0.000001
GROUP BY idx, species
