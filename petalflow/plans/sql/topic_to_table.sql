-- Raw text of every distinct message.
SELECT decode(value) AS message
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM measurement_topic)
