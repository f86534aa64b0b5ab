"""Mixing sources to target weights by Poisson replication.

Every source has a mean repetition rate that brings it to its share of the mix. Each document
draws its number of copies from the Poisson distribution of that rate: a hash of the document
is the uniform number at which the distribution function is inverted, so a rerun gives the
same mix and no counter is shared between tasks. Copies are then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import packed, quoted, stored, unpacked

#: A larger rate is drawn as a sum of independent draws of at most this rate each.
LARGEST_DRAW = 64.0


def poisson_table(rate: Column) -> Column:
    """Distribution function at 0, 1, 2, ... up to where a double cannot tell it from 1."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("cdf"))
    steps = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + p)).alias("cdf"))

    return F.aggregate(steps, start, step, lambda acc: acc["cdf"])


def uniform(*seeds: Column) -> Column:
    """A double in [0, 1) from 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) * F.lit(2.0 ** -53)


def source_rates(docs: DataFrame, source: str, weights: dict[str, float] | None, size: float | None,
                 temperature: float) -> DataFrame:
    """``source, rate, draws, cdf``: one row per source.

    ``weights`` are shares of the mix (any positive scale; a source not named gets none).
    Without them a source's share is its row count to the power ``temperature``.
    """
    counts = docs.groupBy(F.col(quoted(source)).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.pow("n", F.lit(float(temperature))))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        counts = counts.join(named, F.col("source").cast("string").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    counts = stored(counts.select("source", "n", "weight"), "source-counts")
    total = counts.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights")).first()
    rows, all_weights = (total["rows"] or 0) if size is None else size, total["weights"] or 1.0
    rated = counts.withColumn("rate", F.lit(float(rows)) * F.col("weight") / F.lit(float(all_weights)) / F.col("n"))
    rated = rated.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_DRAW)).cast("int"))
    return stored(rated.select("source", "rate", "draws", poisson_table(F.col("rate") / F.col("draws")).alias("cdf")), "source-rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float | None = None,
                temperature: float = 0.5, seed: int = 17, source: str = "source", id_col: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Copies of the rows of ``docs`` in the wanted proportions, in random order.

    ``size`` is the expected number of rows out (default: as many as in). Adds ``copy``,
    numbered from 1 within a document. NULL is a source like any other. The draw depends on
    seed, id and text, so rows that repeat both get equally many copies. An empty table
    gives an empty mix.

    The table of rates has one row per source and is written before the join, so Spark knows
    its size: it broadcasts it below its threshold and otherwise joins by source, splitting a
    hot one. The only shuffle of whole rows is the final one, by a hash of document and copy.
    """
    rates = source_rates(docs, source, weights, size, temperature)
    key = [F.col(f"row.{quoted(id_col)}"), F.col(f"row.{quoted(text)}")]
    drawn = packed(docs).join(rates, F.col(f"row.{quoted(source)}").eqNullSafe(F.col("source")))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, k: n + F.size(
        F.filter("cdf", lambda below: below <= uniform(F.lit(seed), k, F.col("print")))))
    drawn = drawn.withColumn("print", F.xxhash64(*key)).withColumn("copies", copies).where("copies > 0")
    dealt = (drawn.select("row", "print", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
             .withColumn("place", F.xxhash64(F.lit(seed + 1), "print", "copy")))
    return unpacked(dealt.repartition("place").sortWithinPartitions("place"), docs.columns, copy=F.col("copy"))
