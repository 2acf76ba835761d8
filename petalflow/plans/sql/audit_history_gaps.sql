-- Entries per audited table, and those whose old row is not what the row's entry before them left.
WITH c AS (
  SELECT id, table_name, operation_type,
         CASE operation_type WHEN 'UPDATE' THEN json_extract(changed_data, '$.before')
                             WHEN 'DELETE' THEN json_extract(changed_data, '$') END AS old_row,
         CASE operation_type WHEN 'UPDATE' THEN json_extract(changed_data, '$.after')
                             WHEN 'INSERT' THEN json_extract(changed_data, '$') END AS new_row
  FROM audit_feed
), p AS (
  SELECT *, lag(new_row) OVER (PARTITION BY table_name, json_extract_string(coalesce(new_row, old_row), '$.id') ORDER BY id) AS expected
  FROM c
), b AS (
  SELECT *, CASE WHEN operation_type = 'INSERT' THEN expected IS NOT NULL
                 ELSE expected IS NULL OR expected IS DISTINCT FROM old_row END AS broken
  FROM p
)
SELECT table_name, count(*) AS n_entries, count(*) FILTER (WHERE broken) AS n_broken,
       min(id) FILTER (WHERE broken) AS first_broken_id
FROM b GROUP BY table_name
