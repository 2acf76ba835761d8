"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from petalflow.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    What follows reads the files: nothing before them runs again, whichever
    executor is lost.  The folder belongs to the session's checkpoints and goes
    when the cluster clears those.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
