"""Connected components of a graph of document ids, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node reachable) for an edge table ``a, b`` of longs.

    Alternates two steps until the edges no longer change: every node's larger
    neighbours are tied to its smallest one, then its smaller neighbours are. Both are
    one min-aggregation and one join, so a hub with many edges is pre-aggregated by each
    task and its join partition can be split. Each round is written to the shared folder.
    """
    e = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct(), "components")
    mark = _mark(e)
    while mark[0]:
        both = e.union(e.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        e = stored(small, "components")
        now = _mark(e)
        if now == mark:
            break
        mark = now
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).union(e.select("b", "b").distinct())


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
