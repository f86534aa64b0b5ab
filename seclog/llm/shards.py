"""Reproducible global shuffle into shards, computed from row numbers alone.

Rows are numbered by id over the whole table. A Feistel network permutes the numbers; a result
beyond the last row is permuted again until it falls inside (cycle walking), which keeps the
map one to one. Place p belongs to shard ``p mod shards`` at slot ``p div shards``, so any row's
shard and slot, and any slot's row, follow from its number, the row count and the seed.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import packed, stored, unpacked
from seclog.session import ship_package

ROUNDS = 6


def _mixed(half: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """Round function: a 64-bit finaliser of the half, the round and the seed."""
    key = np.uint64((seed * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD1B54A32D192ED03) % 2**64)
    x = (half ^ key) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _walk(numbers: np.ndarray, rows: int, seed: int, turns: list[int]) -> np.ndarray:
    half = np.uint64(max(1, (max(rows - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    forward = turns == sorted(turns)
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for turn in turns:
            if forward:
                left, right = right, left ^ (_mixed(right, seed, turn) & mask)
            else:
                left, right = right ^ (_mixed(left, seed, turn) & mask), left
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= np.uint64(rows)]
    return out.astype(np.int64)


def place_of(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """Shuffled place of each row number, 0 to ``rows`` - 1."""
    return _walk(np.asarray(numbers), rows, seed, list(range(ROUNDS)))


def number_at(places: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """Row number at each shuffled place: the inverse of :func:`place_of`."""
    return _walk(np.asarray(places), rows, seed, list(range(ROUNDS))[::-1])


def assign_shards(rows: DataFrame, shards: int, seed: int = 29, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    Numbers follow the id, then a hash of the row, so they don't depend on file order. Rows
    equal in every column are interchangeable. NULL ids come first. Pass the columns that
    identify a row, not whole texts: they are sorted and written once.

    The sorted rows are numbered within their partitions; only the partitions' row counts,
    one number each, are added up to give each partition its offset.
    """
    spark = rows.sparkSession
    ship_package(spark)
    mark = F.xxhash64(*[F.col(f"row.`{c}`") for c in rows.columns])
    parts = stored(packed(rows).orderBy(F.col(f"row.`{id_col}`"), mark)
                   .withColumn("at", F.monotonically_increasing_id())
                   .select("row", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit(2**33 - 1)).alias("at")), "row-numbers")
    counts = sorted(tuple(r) for r in parts.groupBy("part").count().collect())
    ends = list(accumulate(n for _, n in counts))
    total = ends[-1] if ends else 0
    offsets = spark.createDataFrame([(part, end - n) for (part, n), end in zip(counts, ends)], "part long, before long")

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(place_of(number.to_numpy(), total, seed))

    numbered = parts.join(F.broadcast(offsets), "part").withColumn("number", F.col("before") + F.col("at")).withColumn("place", place("number"))
    return unpacked(numbered, rows.columns, row_number=F.col("number"), shard=(F.col("place") % shards).cast("int"),
                    slot=F.floor(F.col("place") / shards).cast("long"))
