"""Exact per-group medians that do not gather a large group into one task.

The values are sorted globally (range partitioning splits a hot group over many
partitions), each row gets its position from ``monotonically_increasing_id`` after the
sort, and per-(group, partition) counts turn positions into ranks within the group.
The sorted copy is written once with ``checkpoint()`` into the shared checkpoint folder,
so both passes read the same positions and a lost executor re-reads files instead of
re-running the sort.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seclog.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def sorted_positions(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value, _p, _i``: non-NULL values sorted by (key, value); ``_p`` is the sorted
    partition and ``_i`` the row's index in it. Checkpointed (lineage cut)."""
    checkpoint_root(df.sparkSession)
    v = df.filter(F.col(value).isNotNull()).select(key, value).persist(StorageLevel.MEMORY_AND_DISK)
    ids = (v.orderBy(key, value)
           .withColumn("_id", F.monotonically_increasing_id())
           .withColumns({"_p": F.shiftright(F.col("_id"), 33), "_i": F.col("_id").bitwiseAND(F.lit(_LOW_BITS))})
           .drop("_id")
           .persist(StorageLevel.MEMORY_AND_DISK))
    saved = ids.checkpoint(eager=True)
    ids.unpersist()
    v.unpersist()
    return saved


def median_from_positions(pos: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """The middle value per group, the mean of the two middle ones for an even count."""
    parts = pos.groupBy(key, "_p").agg(F.min("_i").alias("_lo"), F.count(F.lit(1)).alias("_n"))
    wk = Window.partitionBy(key)
    parts = parts.withColumns({
        "_off": F.coalesce(F.sum("_n").over(wk.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_total": F.sum("_n").over(wk),
    })
    ranked = pos.join(parts, [key, "_p"], "inner").withColumn(
        "_rank", F.col("_off") + (F.col("_i") - F.col("_lo")) + F.lit(1))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    mid = ranked.filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return mid.groupBy(key).agg(F.avg(value).alias(out))


def exact_median(df: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """``key, out``: the exact median of ``value`` per ``key``."""
    return median_from_positions(sorted_positions(df, key, value), key, value, out)
