"""Stretches of a text that repeat one group of words over and over, and texts without the repeats.

The texts of a slice are laid end to end, and the dictionary of basic factors is built over them:
for 1, 2, 4, ... words, every place gets the name of the words that begin there, made from the
names of its two halves. Within twice that length, the occurrences of one name form arithmetic
progressions. Their steps are the periods, and neighbouring places with the same step extend a
run as far as it goes. Places whose words occur only once drop out of the longer lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import quoted
from seclog.session import ship_package

#: Texts worked on at once.
TEXTS = 1000
RUNS = "array<struct<start:long,length:long,period:long>>"


def periodic_runs(names: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows ``start, length, period`` of all maximal runs in a sequence of integers, by start and period.

    A run has its smallest period, ``min_length`` items and ``min_repeats`` (3 or more) periods at least.
    """
    found = [np.empty((0, 3), np.int64)]
    places, names, size = np.arange(len(names)), names.astype(np.int64), 1
    while len(places):
        order = np.argsort(names, kind="stable")
        ordered, at = names[order], places[order]
        same, step = ordered[1:] == ordered[:-1], np.diff(at)
        # A step counts at the first size that is no smaller, so every run comes up once.
        near = same & (step <= size) & (step > size // 2)
        first = np.argsort(at[:-1][near])
        start, period = at[:-1][near][first], step[near][first]
        if len(start):
            new = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(period) != 0)])
            length = np.diff(np.r_[new, len(start)]) + size - 1 + period[new]
            long = length >= np.maximum(min_length, min_repeats * period[new])
            found.append(np.stack([start[new], length, period[new]], 1)[long])
        # Name twice as many words, where both halves occur more than once.
        names[order] = np.cumsum(np.r_[True, ~same])
        repeated = np.zeros(len(places), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        places, names = places[repeated], names[repeated]
        half = np.searchsorted(places, places + size)
        whole = np.flatnonzero(half < len(places))
        whole = whole[places[half[whole]] == places[whole] + size]
        names = names[whole] * (1 + names.max(initial=0)) + names[half[whole]]
        places, size = places[whole], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_in_texts(texts: list[str | None], min_length: int, min_repeats: int) -> tuple[list[list[dict]], list[str]]:
    """Runs of each text, and each text's remaining words."""
    # Bytes split at just the blanks that separate words here: space and U+0009 to U+000D.
    words = [(t or "").encode().split() for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    flat = np.empty(ends[-1], dtype=object)
    for w, start in zip(words, starts.tolist()):
        flat[start:start + len(w)] = w
    names = np.empty(len(flat), np.int64)
    inside = np.ones(len(flat), bool)
    inside[ends - 1] = False
    names[inside] = pd.factorize(flat[inside])[0]
    names[~inside] = -1 - np.arange(len(texts))  # each text ends with a name of its own, which no run can hold
    runs = periodic_runs(names, min_length, min_repeats)
    text_of = np.searchsorted(ends, runs[:, 0], "right")
    listed: list[list[dict]] = [[] for _ in texts]
    for k, (start, length, period) in zip(text_of.tolist(), runs.tolist()):
        listed[k].append({"start": start - int(starts[k]), "length": length, "period": period})
    depth = np.zeros(len(flat) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth)[:-1] == 0
    left = [b" ".join(flat[s:s + len(w)][kept[s:s + len(w)]] if r else w).decode() for w, r, s in zip(words, listed, starts.tolist())]
    return listed, left


def collapse_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``: one scan, no shuffle.

    Words are separated by white space of ASCII and numbered from 0. ``runs`` lists, by start and
    period, each longest stretch of words that equal the words one period before, with at least
    ``min_length`` words and ``min_repeats`` (3 or more) periods. ``collapsed`` has the words, joined by one
    space, without those that a run holds after its first period. NULL counts as empty: no words,
    no runs and an empty text.
    """
    ship_package(docs.sparkSession)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS):
                batch = whole.slice(at, TEXTS)
                runs, left = runs_in_texts(batch.column(1).to_pylist(), min_length, min_repeats)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, run_type), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.col(quoted(text)).alias("text")).mapInArrow(
        run, f"doc_id long, runs {RUNS}, collapsed string")
