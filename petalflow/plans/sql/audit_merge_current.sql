-- Current rows of every audited table: the last change of each row id, unless it is a delete.
WITH c AS (
  SELECT id, table_name, operation_type,
         CASE WHEN operation_type = 'UPDATE' THEN json_extract(changed_data, '$.after')
              ELSE json_extract(changed_data, '$') END AS image
  FROM audit_feed
), l AS (
  SELECT table_name, CAST(json_extract(image, '$.id') AS BIGINT) AS row_id,
         arg_max(operation_type, id) AS op, arg_max(image, id) AS image
  FROM c GROUP BY 1, 2
)
SELECT table_name, row_id, json_extract_string(image, '$.name') AS name, json_extract_string(image, '$.tier') AS tier
FROM l WHERE op <> 'DELETE'
