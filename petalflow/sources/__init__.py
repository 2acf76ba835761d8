"""Readers: topics (Kafka or a Parquet dump with Kafka's columns), tables, CSV lines, key-value rows."""
