-- Inserts, updates, deletes, no-op updates and rows touched per table and day.
WITH c AS (
  SELECT *, CASE WHEN operation_type = 'UPDATE' THEN CAST(json_extract(changed_data, '$.after.id') AS BIGINT)
                 ELSE CAST(json_extract(changed_data, '$.id') AS BIGINT) END AS row_id,
         operation_type = 'UPDATE' AND json_extract(changed_data, '$.before') = json_extract(changed_data, '$.after') AS noop
  FROM audit_feed
)
SELECT table_name, CAST(changed_at AS DATE) AS day,
       count(*) FILTER (WHERE operation_type = 'INSERT') AS n_insert,
       count(*) FILTER (WHERE operation_type = 'UPDATE') AS n_update,
       count(*) FILTER (WHERE operation_type = 'DELETE') AS n_delete,
       count(*) FILTER (WHERE noop) AS n_noop_update,
       count(DISTINCT row_id) AS n_rows_touched
FROM c GROUP BY 1, 2
