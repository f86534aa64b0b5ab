"""Helpers shared by the corpus operators: packed rows, stored intermediate tables, label folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def packed(df: DataFrame, name: str = "row") -> DataFrame:
    """Each row as one struct column, so columns an operator adds cannot clash with the input's."""
    return df.select(F.struct(*[F.col(quoted(c)) for c in df.columns]).alias(name))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpacked(df: DataFrame, columns: list[str], **more: Column) -> DataFrame:
    """The packed columns again; ``more`` replaces or follows them by name."""
    kept = [more.pop(c).alias(c) if c in more else F.col(f"row.{quoted(c)}") for c in columns]
    return df.select(*kept, *[v.alias(k) for k, v in more.items()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Cuts the lineage: a lost executor costs the tasks it ran, and later steps neither
    recompute what came before nor depend on any machine's disk.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; every other character stays. NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, from whose labels nothing is learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``.

    Catalyst copies a column's expression into each place that names it; inside a lambda
    over an array that would evaluate it once per element.
    """
    return F.transform(F.array(value), body)[0]
