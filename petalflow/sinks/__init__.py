"""Writers: the Parquet lake, relational tables, topics, key-value and document stores."""
