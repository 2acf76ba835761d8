-- Updates whose before and after images are equal.
SELECT id, table_name, CAST(json_extract(changed_data, '$.after.id') AS BIGINT) AS row_id, changed_at
FROM audit_feed
WHERE operation_type = 'UPDATE' AND json_extract(changed_data, '$.before') = json_extract(changed_data, '$.after')
