"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed once, behind a Generate node.

    Filters written on these columns cannot be pushed below the Generate, so Catalyst
    does not copy expensive regular expressions into a pushed-down filter.
    """
    struct = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def after_first(text: Column, mark: str) -> Column:
    """The text after the first occurrence of ``mark``; NULL when it does not occur."""
    pos = F.instr(text, mark)
    return F.when(pos > 0, F.substr(text, pos + F.lit(len(mark))))


def extract(text: Column, pattern: str, group: int) -> Column:
    """A capture that is never empty when the pattern matches: NULL otherwise."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def contains_any(text: Column, markers) -> Column:
    cond = None
    for m in markers:
        c = text.contains(m)
        cond = c if cond is None else (cond | c)
    return cond


def first_marker(text: Column, markers) -> Column:
    out = None
    for m in reversed(list(markers)):
        out = F.when(text.contains(m), F.lit(m)) if out is None else F.when(text.contains(m), F.lit(m)).otherwise(out)
    return out


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
