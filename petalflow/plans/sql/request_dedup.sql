-- One row per request id with its receipts and the earliest receipt's body.
WITH r AS (
  SELECT request_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         count(DISTINCT received_at) AS n_receipts,
         arg_min({'model_name': model_name, 'version': version, 'features': features}, received_at) AS b
  FROM score_requests GROUP BY request_id
)
SELECT request_id, first_received_at, last_received_at, n_receipts,
       b.model_name AS model_name, b.version AS version, b.features AS features
FROM r
