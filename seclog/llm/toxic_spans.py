"""Toxic spans in documents, tagged by a linear-chain conditional random field.

Only whole documents carry labels. Words and word beginnings that occur almost only in toxic
documents label the tokens; from these the field learns weights for the forms of words and for
passing from one tag to the next. Forward-backward marginals say how likely each token is toxic.
They give the offending places and, through a logistic curve, the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.quality_trees import sample_of
from seclog.llm.rows import quoted, stored
from seclog.session import ship_package

#: Labelled documents learned from, and runs of words the field is trained on, of each kind.
SAMPLE, RUNS = 10_000, 4_000
#: Words in a training run.
RUN_WORDS = 24
#: A word form labels tokens if so many documents have it, this share of them toxic.
LEAST_DOCS, LEAST_SHARE = 5, 0.8
#: Size of the table of weights; word forms are hashed into it.
WEIGHTS = 1 << 16

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCORES = "doc_id long, score double, spans array<struct<start:int,end:int,p:double>>"


def lowered(text: str) -> str:
    """Lower case of the same length: the few letters whose lower case is longer stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def forms(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings of 4 to 6 letters."""
    return word, word[:4] + "-", word[:5] + "-", word[:6] + "-"


def slots(words: list[str]) -> np.ndarray:
    """Places of each word's forms in the table of weights, a row per word."""
    flat = np.array([f for w in words for f in forms(w)], dtype=object)
    return (pd.util.hash_array(flat, categorize=False) % np.uint64(WEIGHTS)).astype(np.int64).reshape(len(words), -1)


class Field(NamedTuple):
    """Weights of word forms for the tag "toxic", a bias, and scores of the four tag changes."""

    weights: np.ndarray
    bias: float
    change: np.ndarray
    curve: np.ndarray

    def emissions(self, words: list[str]) -> dict[str, float]:
        if not words:
            return {}
        return dict(zip(words, (self.weights[slots(words)].sum(1) + self.bias).tolist()))


def marginals(e: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of "toxic" for each token, and the forward and backward parts of it.

    ``e`` holds the emissions of all sequences, one after the other. With two tags a message
    is one number, its log odds, so one numpy operation moves all sequences on by a token.
    """
    (a, b), (c, d) = np.exp(change)
    forward, backward = e.copy(), np.zeros_like(e)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")  # sequences with a t-th token
    for t in range(1, longest):
        at = starts[:alive[t]] + t
        x = np.exp(forward[at - 1])
        forward[at] += np.log((b + d * x) / (a + c * x))
    for t in range(longest - 1, 0, -1):
        at = starts[:alive[t]] + t
        x = np.exp(e[at] + backward[at])
        backward[at - 1] = np.log((c + d * x) / (a + b * x))
    return forward + backward, forward, backward


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def train_field(runs: list[list[str]], tags: list[list[int]], steps: int = 60, penalty: float = 1e-3) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and tag changes of greatest likelihood, by Adam on all runs."""
    lengths, y = np.array([len(r) for r in runs]), np.array([t for run in tags for t in run], float)
    words, which = np.unique(np.array([w for r in runs for w in r], dtype=object), return_inverse=True)
    places = slots(words.tolist())[which]
    before = np.setdiff1d(np.arange(len(y) - 1), np.cumsum(lengths) - 1)  # tokens that have a next one
    pair = np.array([[((y[before] == i) & (y[before + 1] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    theta, m, v = np.zeros(WEIGHTS + 5), 0.0, 0.0
    theta[WEIGHTS] = -3
    for step in range(1, steps + 1):
        change = theta[WEIGHTS + 1:].reshape(2, 2)
        e = theta[places].sum(1) + theta[WEIGHTS]
        odds, forward, backward = marginals(e, lengths, change)
        error, later = y - _probability(odds), (e + backward)[before + 1]
        joint = np.stack([[i * forward[before] + change[i, j] + j * later for j in (0, 1)] for i in (0, 1)])
        joint = np.exp(joint - joint.max((0, 1)))
        expected = (joint / joint.sum((0, 1))).sum(2)
        gradient = np.concatenate([np.bincount(places.ravel(), np.repeat(error, places.shape[1]), WEIGHTS), [error.sum()], (pair - expected).ravel()])
        gradient = gradient / len(runs) - penalty * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta += 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return theta[:WEIGHTS], float(theta[WEIGHTS]), theta[WEIGHTS + 1:].reshape(2, 2)


def tag(texts: list[str], field: Field, emissions: dict[str, float]) -> list[np.ndarray]:
    """Probability of "toxic" for every word of every text; each line is a sequence.

    ``emissions`` remembers words between calls.
    """
    words, lengths, sizes = [], [], []
    for t in texts:
        before = len(words)
        for line in lowered(t).split("\n"):
            found = WORD.findall(line)
            words += found
            lengths.append(len(found))
        sizes.append(len(words) - before)
    emissions.update(field.emissions(list(set(words).difference(emissions))))
    e = np.fromiter(map(emissions.__getitem__, words), float, len(words))
    return np.split(_probability(marginals(e, np.array(lengths), field.change)[0]), np.cumsum(sizes)[:-1]) if texts else []


def summary(p: np.ndarray) -> list[float]:
    """What a document's score is based on: its most toxic word, and how many there are."""
    return [1.0, float(p.max()), float(np.log1p(p[p > 0.05].sum()))] if len(p) else [1.0, 0.0, 0.0]


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, runs: int = RUNS, text: str = "text", id_col: str = "doc_id") -> Field:
    """A field learned from ``labels`` (``doc_id, toxic``) on a bounded sample.

    Forms are counted over the whole sample by the cluster. ``runs`` runs of words with a
    labelled token and as many without are brought together for training. Where no form
    tells toxic documents apart, every document gets the sample's share of toxic ones.
    """
    ship_package(docs.sparkSession)
    known = stored(sample_of(docs, labels, "toxic", sample, text, id_col), "toxicity-sample")

    def doc_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, y in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                found = sorted({f for w in set(WORD.findall(lowered(t))) for f in forms(w)})
                yield pa.RecordBatch.from_pydict({"form": pa.array(found, pa.string()), "y": pa.array([y] * len(found), pa.float64())})

    counted = known.mapInArrow(doc_forms, "form string, y double").groupBy("form").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("toxic"))
    telling = counted.where((F.col("n") >= LEAST_DOCS) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
    telling = {r["form"] for r in telling.orderBy(F.desc("toxic"), "form").limit(sample).collect()}

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.column(0).to_pylist():
                words = WORD.findall(lowered(t))
                tags = [int(not telling.isdisjoint(forms(w))) for w in words]
                starts = range(0, len(words), RUN_WORDS)
                yield pa.RecordBatch.from_pydict({
                    "words": pa.array([words[k:k + RUN_WORDS] for k in starts], pa.list_(pa.string())),
                    "tags": pa.array([tags[k:k + RUN_WORDS] for k in starts], pa.list_(pa.int32())),
                    "toxic": pa.array([any(tags[k:k + RUN_WORDS]) for k in starts], pa.bool_())})

    cut = known.mapInArrow(cut_runs, "words array<string>, tags array<int>, toxic boolean")
    chosen = [r for kind in ("toxic", "NOT toxic") for r in cut.where(kind).orderBy(F.xxhash64("words"), "words").limit(runs).collect()]
    if telling and chosen:
        weights, bias, change = train_field([r["words"] for r in chosen], [r["tags"] for r in chosen])
    else:
        weights, bias, change = np.zeros(WEIGHTS), -9.0, np.zeros((2, 2))
    field = Field(weights.astype(np.float32), bias, change, np.zeros(3))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emissions: dict[str, float] = {}
        for batch in batches:
            found = [summary(p) for p in tag(batch.column(0).to_pylist(), field, emissions)]
            yield pa.RecordBatch.from_pydict({"x": pa.array(found, pa.list_(pa.float64())), "y": batch.column(1)})

    judged = known.mapInArrow(summaries, "x array<double>, y double").orderBy("x", "y").toPandas()
    if len(judged):
        field = field._replace(curve=fit_curve(np.array(judged["x"].tolist()), judged["y"].to_numpy()))
    return field


def score_toxicity(docs: DataFrame, field: Field, least: float = 0.5, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, score, spans`` for every row of ``docs``: one scan, no shuffle.

    ``spans`` has the character offsets of every word whose marginal is ``least`` or more.
    NULL counts as empty; a text without words has no spans and the lowest score.
    """
    ship_package(docs.sparkSession)
    shape = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emissions: dict[str, float] = {}
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                if len(emissions) > 300_000:
                    emissions.clear()
                scores, spans = [], []
                for t, p in zip(texts, tag(texts, field, emissions)):
                    scores.append(1 / (1 + np.exp(-np.clip(np.dot(summary(p), field.curve), -30, 30))))
                    bad = set(np.flatnonzero(p >= least).tolist())
                    spans.append([{"start": m.start(), "end": m.end(), "p": float(p[k])} for k, m in enumerate(WORD.finditer(lowered(t))) if k in bad] if bad else [])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, shape.field(2).type)], schema=shape)

    return docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.col(quoted(text)).alias("text")).mapInArrow(run, SCORES)
