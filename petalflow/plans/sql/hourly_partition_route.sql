-- Hour range and range name of every training row.
SELECT idx, 'iris_data_json_' || strftime(date_trunc('hour', created_at), '%Y%m%d_%H') AS partition_name,
       date_trunc('hour', created_at) AS range_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS range_end
FROM measurement_rows
