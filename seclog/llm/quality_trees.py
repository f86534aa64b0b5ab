"""Text quality by gradient-boosted trees over document statistics.

Statistics are binned, and each tree grows level by level from histograms of gradients. The
trained trees are flattened into arrays, so a batch of documents descends one level of a tree per
numpy operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import held_out, packed, quoted, unpacked
from seclog.session import ship_package

#: Labelled documents learned from, chosen by a hash of their ids.
SAMPLE = 20_000
STATISTICS = [
    "log_bytes", "log_words", "word_length", "upper", "digits", "punctuation", "symbols", "bars", "shouts", "blanks",
    "non_ascii", "distinct_words", "same_as_last", "ends_in_mark", "log_lines", "distinct_lines", "short_lines", "log_line_words"]


MARKS, BLANKS = b".,;:!?#$%&*", b" \t\n\r\x0b\x0c"
#: Bytes counted for one statistic each.
CLASSES = np.stack([np.isin(np.arange(256), list(c)).astype(np.int64) for c in (
    bytes(range(65, 91)), b"0123456789", b".,;:?'\"()-", b"#$%&*+/<=>@\\^_`{}~[]", b"|", b"!", BLANKS, bytes(range(128, 256)))])
#: 1 for a mark that may end a word, 2 for a blank.
ENDS = np.isin(np.arange(256), list(MARKS)).astype(np.uint8) + 2 * np.isin(np.arange(256), list(BLANKS)).astype(np.uint8)


def statistics(text: str) -> list[float]:
    """The numbers in ``STATISTICS`` for one whole text; an empty text has zeros."""
    raw = text.encode()
    if not raw:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(raw, np.uint8)
    counts = CLASSES @ np.bincount(codes, minlength=256)
    kind = ENDS[codes]
    marked = np.count_nonzero((kind[:-1] == 1) & (kind[1:] == 2)) + int(kind[-1] == 1)
    words, lines = raw.lower().split(), [x for x in raw.split(b"\n") if x.strip()]
    n, m = max(1, len(words)), max(1, len(lines))
    return [np.log1p(len(raw)), np.log1p(len(words)), (len(raw) - counts[6]) / n, *counts / len(raw), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, marked / n, np.log1p(len(lines)), len(set(lines)) / m,
            sum(len(x) < 30 for x in lines) / m, np.log1p(n / m)]


class Trees(NamedTuple):
    """All trees in one array per field; nodes of tree t begin at t * nodes."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        nodes = 2 ** (self.depth + 1) - 1
        roots = np.arange(0, len(self.feature), nodes)
        at, rows = np.zeros((len(x), len(roots)), np.int64), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = roots + at
            at = 2 * at + 1 + (x[rows, self.feature[node]] > self.cut[node])
        return 1 / (1 + np.exp(-self.start - self.value[roots + at].sum(1)))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 5.0) -> Trees:
    """Boosted trees for the probability that ``y`` is 1."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    nodes = 2 ** (depth + 1) - 1
    feature, cut, value = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    if not len(y) or y.min() == y.max():
        return Trees(feature.ravel(), cut.ravel(), value.ravel(), depth, start)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], 1)
    width, columns, total = x.shape[1] * bins, np.arange(x.shape[1]) * bins, np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h, at = y - p, p * (1 - p), np.zeros(len(x), np.int64)
        for level in range(depth + 1):
            first, count = 2**level - 1, 2**level
            value[t, first:first + count] = rate * np.bincount(at - first, g, count) / (np.bincount(at - first, h, count) + 1)
            if level == depth:
                break
            cell = ((at - first) * width)[:, None] + columns + binned
            sums = [np.bincount(cell.ravel(), np.repeat(w, x.shape[1]), count * width).reshape(count, -1, bins).cumsum(2) for w in (g, h)]
            (lg, lh), (tg, th) = sums, [s[:, :, -1:] for s in sums]
            gain = lg**2 / (lh + 1) + (tg - lg)**2 / (th - lh + 1) - tg**2 / (th + 1)
            gain[(lh < least / 4) | (th - lh < least / 4)] = 0
            best = gain[:, :, :-1].reshape(count, -1).argmax(1)
            f, b = best // (bins - 1), best % (bins - 1)
            useful = gain[np.arange(count), f, b] > 1e-6
            feature[t, first:first + count] = f
            cut[t, first:first + count] = np.where(useful, edges[f, b], np.inf)
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[t, at]] > cut[t, at])
        # A node that isn't split sends all its rows left, so every row ends on the last level.
        total += value[t, at]
    return Trees(feature.ravel(), cut.ravel(), value.ravel(), depth, start)


def sample_of(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str, id_col: str) -> DataFrame:
    """``text, y`` of at most ``rows`` labelled documents outside the held-out fold.

    The chosen ids are few by construction, so they are broadcast and no text is shuffled.
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
              .select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("y")).orderBy(F.xxhash64("id"), "id").limit(rows))
    return (docs.select(F.col(quoted(id_col)).alias("id"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "y"))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text: str = "text", id_col: str = "doc_id") -> Trees:
    """Trees learned from ``labels`` (``doc_id, quality``) on a bounded sample.

    Statistics are computed by the tasks; the job's start gets numbers, not texts. Without any
    label every document scores one half.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"x": pa.array([statistics(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64())), "y": batch.column(1)})

    known = sample_of(docs, labels, "quality", sample, text, id_col).mapInArrow(measure, "x array<double>, y double").toPandas()
    known = known.assign(order=known["x"].map(tuple)).sort_values(["order", "y"])  # the same trees for any order of rows
    return train(np.array(known["x"].tolist()).reshape(-1, len(STATISTICS)), known["y"].to_numpy())


def score_quality(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """All rows of ``docs`` and ``quality_score``, 0 to 1. NULL texts count as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        return pd.Series(trees.score(np.array([statistics(t or "") for t in texts])))

    return unpacked(packed(docs).withColumn("score", score(F.col(f"row.{quoted(text)}"))), docs.columns, quality_score=F.col("score"))
