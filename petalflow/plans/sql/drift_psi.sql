-- Population stability index of each later day against the first seven days, per measure.
WITH r AS (
  SELECT CAST(created_at AS DATE) AS day, sepal_length, sepal_width, petal_length, petal_width FROM measurement_rows
  WHERE idx IS NOT NULL AND created_at IS NOT NULL AND species IS NOT NULL
    AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
    AND NOT isnan(sepal_length) AND NOT isnan(sepal_width) AND NOT isnan(petal_length) AND NOT isnan(petal_width)
), l AS (
  UNPIVOT r ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measure VALUE x
), b AS (
  SELECT day, measure, CASE WHEN x >= 20 THEN 40 ELSE CAST(floor(x / 0.5) AS INTEGER) END AS bin FROM l
), d0 AS (SELECT min(day) AS d0 FROM r),
cnt AS (SELECT day, measure, bin, count(*) AS n FROM b GROUP BY ALL),
base AS (
  SELECT measure, bin, sum(n) / sum(sum(n)) OVER (PARTITION BY measure) AS b
  FROM cnt, d0 WHERE day < d0 + 7 GROUP BY measure, bin
), later AS (
  SELECT day, measure, bin, n / sum(n) OVER (PARTITION BY day, measure) AS p FROM cnt, d0 WHERE day >= d0 + 7
), grid AS (
  SELECT DISTINCT day, measure, bin FROM (
    SELECT d.day, d.measure, base.bin FROM (SELECT DISTINCT day, measure FROM later) d JOIN base USING (measure)
    UNION ALL SELECT day, measure, bin FROM later)
), s AS (
  SELECT g.day, g.measure,
         CASE WHEN coalesce(later.p, 0) = 0 THEN 0.0001 ELSE later.p END AS p,
         CASE WHEN coalesce(base.b, 0) = 0 THEN 0.0001 ELSE base.b END AS b
  FROM grid g LEFT JOIN later USING (day, measure, bin) LEFT JOIN base USING (measure, bin)
)
SELECT day, measure, sum((p - b) * ln(p / b)) AS psi FROM s GROUP BY day, measure
