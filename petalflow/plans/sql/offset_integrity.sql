-- Per topic partition: row and message counts, offset span, gaps, replays and late create times.
WITH msgs AS (
  SELECT topic, "partition", "offset", max("timestamp") AS ts, count(*) AS copies
  FROM measurement_topic GROUP BY topic, "partition", "offset"
), marked AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM msgs
)
SELECT topic, "partition", sum(copies)::BIGINT AS n_rows, count(*) AS n_messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       sum(copies)::BIGINT - count(*) AS repeated_rows,
       count(*) FILTER (WHERE ts < prev_max - INTERVAL 1 HOUR) AS late_messages
FROM marked GROUP BY topic, "partition"
