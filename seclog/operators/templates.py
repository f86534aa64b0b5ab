"""Shapes of log messages: what stays of a line when its changing parts are left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.operators.syslog import parse_header


def template_of(text: Column) -> Column:
    """``text`` with every piece that holds a digit replaced by ``<*>`` and single spaces between pieces."""
    # Looking behind lets a match start only where a piece does, so a long piece is read once.
    marked = F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "<*>")
    return F.trim(F.regexp_replace(marked, r"\s+", " "))


def template_catalog(raw: DataFrame) -> DataFrame:
    """Rows, hosts, first and last time and an example of each message template per program.

    Lines without a header have no program; their whole message gives the template.
    """
    lines = parse_header(raw.where(F.col("message").isNotNull()))
    return lines.groupBy("program", template_of(F.col("rest")).alias("template")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("host").alias("hosts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min("message").alias("example"))
