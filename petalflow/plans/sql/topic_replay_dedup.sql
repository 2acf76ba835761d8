-- One copy of every message of the measurement topic.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM measurement_topic
