"""Structured Streaming versions of the ingest and report jobs.

Each ``start_*`` function builds a streaming query from a topic (Kafka, or a
folder of Parquet files with Kafka's columns), reusing the batch transforms,
and starts it with a checkpoint so a restart resumes at the saved offsets.
"""
