-- Validity intervals of each row version; updates that change nothing start none.
WITH c AS (
  SELECT id, table_name, operation_type, changed_at,
         CASE WHEN operation_type = 'UPDATE' THEN json_extract(changed_data, '$.after')
              ELSE json_extract(changed_data, '$') END AS image,
         operation_type = 'UPDATE' AND json_extract(changed_data, '$.before') = json_extract(changed_data, '$.after') AS noop
  FROM audit_feed
), e AS (
  SELECT *, CAST(json_extract(image, '$.id') AS BIGINT) AS row_id FROM c WHERE NOT noop
), v AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY table_name, row_id ORDER BY id) AS valid_to,
         sum(CASE WHEN operation_type IN ('INSERT', 'UPDATE') THEN 1 ELSE 0 END)
           OVER (PARTITION BY table_name, row_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS version_no
  FROM e
)
SELECT table_name, row_id, CAST(version_no AS INTEGER) AS version_no, json_extract_string(image, '$.name') AS name,
       json_extract_string(image, '$.tier') AS tier, changed_at AS valid_from, valid_to, id AS change_id
FROM v WHERE operation_type IN ('INSERT', 'UPDATE')
