-- Status of each distinct request's feature vector.
SELECT DISTINCT request_id, received_at,
  CASE WHEN features IS NULL THEN 'null_features'
       WHEN len(features) <> 4 THEN 'wrong_length'
       WHEN list_count(features) <> len(features) THEN 'null_element'
       WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
       ELSE 'ok' END AS status
FROM score_requests
