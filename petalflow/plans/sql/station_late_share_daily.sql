-- Late messages per station and UTC day: create time more than an hour behind the
-- greatest create time among lower offsets of the same partition.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM measurement_topic
), marked AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM msgs
)
SELECT decode(key) AS station, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE "timestamp" < prev_max - INTERVAL 1 HOUR) AS n_late,
       n_late / n_messages AS late_share
FROM marked GROUP BY 1, 2
