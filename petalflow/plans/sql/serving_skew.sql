-- Cumulative shares of requested and training values at every value that either side has.
WITH first_receipt AS (
    SELECT request_id,
           min_by(struct_pack(m := model_name, f := features), received_at) AS body
    FROM score_requests GROUP BY request_id
), counted AS (
    SELECT body.m AS model_name, body.f AS f FROM first_receipt
    WHERE body.m IS NOT NULL AND len(body.f) = 4
      AND len(list_filter(body.f, lambda x: x IS NOT NULL AND isfinite(x))) = 4
), asked AS (
    SELECT model_name, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure, unnest(f) AS x FROM counted
), complete AS (
    SELECT * FROM measurement_rows
    WHERE species IS NOT NULL AND NOT isnan(sepal_length) AND NOT isnan(sepal_width) AND NOT isnan(petal_length) AND NOT isnan(petal_width)
), trained AS (
    SELECT unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
           unnest([sepal_length, sepal_width, petal_length, petal_width]) AS x FROM complete
), places AS (
    SELECT DISTINCT a.model_name, p.measure, p.x
    FROM (SELECT DISTINCT model_name, measure FROM asked) a
    JOIN (SELECT measure, x FROM asked UNION SELECT measure, x FROM trained) p USING (measure)
), a AS (
    SELECT model_name, measure, x, count(*) AS n FROM asked GROUP BY ALL
), t AS (
    SELECT measure, x, count(*) AS n FROM trained GROUP BY ALL
), summed AS (
    SELECT p.model_name, p.measure,
           sum(coalesce(a.n, 0)) OVER upto AS below, sum(coalesce(a.n, 0)) OVER whole AS n_requests,
           sum(coalesce(t.n, 0)) OVER upto AS known, sum(coalesce(t.n, 0)) OVER whole AS total
    FROM places p LEFT JOIN a USING (model_name, measure, x) LEFT JOIN t USING (measure, x)
    WINDOW upto AS (PARTITION BY p.model_name, p.measure ORDER BY p.x), whole AS (PARTITION BY p.model_name, p.measure)
)
SELECT model_name, measure, CAST(max(n_requests) AS BIGINT) AS n_requests, max(abs(below / n_requests - known / total)) AS distance
FROM summed WHERE total > 0 GROUP BY model_name, measure
