-- Changes and distinct row ids per audited table and hour, with the busiest row id.
WITH c AS (
  SELECT table_name, date_trunc('hour', changed_at) AS hour,
         CASE WHEN operation_type = 'UPDATE' THEN CAST(json_extract(changed_data, '$.after.id') AS BIGINT)
              ELSE CAST(json_extract(changed_data, '$.id') AS BIGINT) END AS row_id
  FROM audit_feed
), r AS (
  SELECT table_name, hour, row_id, count(*) AS n FROM c GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, hour ORDER BY n DESC, row_id) AS rk,
         sum(n) OVER (PARTITION BY table_name, hour) AS n_changes,
         count(*) OVER (PARTITION BY table_name, hour) AS n_rows_touched
  FROM r
)
SELECT table_name, hour, CAST(n_changes AS BIGINT) AS n_changes, n_rows_touched,
       row_id AS busiest_row_id, n AS busiest_changes
FROM ranked WHERE rk = 1
