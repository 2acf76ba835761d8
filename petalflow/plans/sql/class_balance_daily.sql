-- Species mix of the training table per load day.
SELECT CAST(created_at AS DATE) AS day, species, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(created_at AS DATE)) AS share
FROM measurement_rows GROUP BY 1, 2
