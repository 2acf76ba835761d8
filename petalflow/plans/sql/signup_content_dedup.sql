-- One row per distinct signup content (PIN as its digest).
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v FROM signup_topic
), p AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_object FROM m
), f AS (
  SELECT *, CASE WHEN is_object THEN json_extract_string(v, '$.name') END AS name,
         CASE WHEN is_object THEN json_extract_string(v, '$.user_id') END AS user_id,
         CASE WHEN is_object THEN json_extract_string(v, '$.password') END AS password,
         CASE WHEN is_object THEN json_extract_string(v, '$.product') END AS product
  FROM p
), s AS (
  SELECT *, CASE WHEN NOT is_object THEN 'not_object'
                 WHEN name IS NULL OR user_id IS NULL OR password IS NULL OR product IS NULL THEN 'missing_field'
                 WHEN NOT regexp_full_match(password, '\p{Nd}{4}') THEN 'bad_pin' END AS reason
  FROM f
), valid AS (
  SELECT name, user_id, sha256(password) AS password, product, "timestamp" FROM s WHERE reason IS NULL
)
SELECT name, user_id, password, product, min("timestamp") AS first_at, count(*) AS n_copies FROM valid GROUP BY ALL
