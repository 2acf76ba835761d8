"""Joins against small lookup tables with an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side broadcast to every task, in bytes of its rows as text.
BROADCAST_BYTES = 32 * 1024 * 1024


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``small`` only when its rows measure at most ``max_bytes``.

    Above the bound the join is left to a shuffle join, where adaptive
    execution splits skewed partitions of the big side.
    """
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
