"""Query-level jobs.  Each public function takes ``(spark, base_dir)`` where
``base_dir`` holds the input tables as ``<name>.parquet`` and returns a lazy
DataFrame; the ``run_*`` functions also write to sinks."""
