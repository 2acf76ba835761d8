"""Running aggregates over ordered groups without one task per group.

A running maximum or count over a group ordered in time would normally be a
window partitioned by the group alone, which sends a hot group (one model
with most of the runs, one busy instance) to a single task.  Here the order
is cut into blocks (a day, a range of offsets) that rise with it:

1. a window inside ``(group, block)`` gives the running value within the
   block;
2. a per-block summary, one row per ``(group, block)``, gives the value over
   all earlier blocks through a window over that small table;
3. the two are combined after a join on ``(group, block)``, which reuses the
   window's partitioning (adaptive execution broadcasts the summary when its
   measured size is small).

``block`` must never decrease along the order within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other (a null group is one group)."""
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])


def _join_prefix(local: DataFrame, summary: DataFrame, group_cols: list[str], block: str,
                 aggs: dict[str, Column]) -> DataFrame:
    earlier = Window.partitionBy(*group_cols).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*group_cols, block, *[agg.over(earlier).alias(name) for name, agg in aggs.items()])
    return join_on_keys(local, prefix, [*group_cols, block])


def with_next(df: DataFrame, col: str, group_cols: list[str], block: str, name: str) -> DataFrame:
    """Add ``name``: the next value of ``col`` in its group (``col`` is the order;
    null for the last row).  Inside a block it is a ``lead``; the last row of
    a block takes the first value of the group's next non-empty block."""
    keys = [*group_cols, block]
    local = df.withColumn("_lnext", F.lead(col).over(Window.partitionBy(*keys).orderBy(col)))
    firsts = local.groupBy(*keys).agg(F.min(col).alias("_first"))
    nxt = firsts.select(*keys, F.lead("_first").over(Window.partitionBy(*group_cols).orderBy(block)).alias("_nfirst"))
    joined = join_on_keys(local, nxt, keys)
    return joined.withColumn(name, F.coalesce("_lnext", "_nfirst")).drop("_lnext", "_nfirst")


def with_previous_max(df: DataFrame, value: Column, group_cols: list[str], block: str,
                      order_cols: list[str], name: str) -> DataFrame:
    """Add ``name``: the max of ``value`` over earlier rows of the group (null if none)."""
    keys = [*group_cols, block]
    w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_v", value).withColumn("_lmax", F.max("_v").over(w))
    summary = local.groupBy(*keys).agg(F.max("_v").alias("_bmax"))
    joined = _join_prefix(local, summary, group_cols, block, {"_pmax": F.max("_bmax")})
    return joined.withColumn(name, F.greatest("_lmax", "_pmax")).drop("_v", "_lmax", "_pmax")


def with_running_sum(df: DataFrame, value: Column, group_cols: list[str], block: str,
                     order_cols: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one."""
    keys = [*group_cols, block]
    w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_v", value).withColumn("_lsum", F.sum("_v").over(w))
    summary = local.groupBy(*keys).agg(F.sum("_v").alias("_bsum"))
    joined = _join_prefix(local, summary, group_cols, block, {"_psum": F.sum("_bsum")})
    return (joined.withColumn(name, F.coalesce("_psum", F.lit(0)) + F.col("_lsum"))
            .drop("_v", "_lsum", "_psum"))


def with_running_count(df: DataFrame, flag: Column, group_cols: list[str], block: str,
                       order_cols: list[str], name: str) -> DataFrame:
    """Add ``name``: rows of the group up to and including this one where ``flag`` holds."""
    return with_running_sum(df, F.coalesce(flag, F.lit(False)).cast("long"), group_cols, block, order_cols, name)


def with_previous(df: DataFrame, col: str, group_cols: list[str], block: str, name: str,
                  tie_cols: list[str] | None = None) -> DataFrame:
    """Add ``name``: the previous value of ``col`` in its group (``col``, then
    ``tie_cols``, is the order; null for the first row), stitched across
    blocks like :func:`with_next`."""
    keys = [*group_cols, block]
    local = df.withColumn("_lprev", F.lag(col).over(Window.partitionBy(*keys).orderBy(col, *(tie_cols or []))))
    lasts = local.groupBy(*keys).agg(F.max(col).alias("_last"))
    prv = lasts.select(*keys, F.lag("_last").over(Window.partitionBy(*group_cols).orderBy(block)).alias("_plast"))
    joined = join_on_keys(local, prv, keys)
    return joined.withColumn(name, F.coalesce("_lprev", "_plast")).drop("_lprev", "_plast")
