"""Language of a text by unigrams over word pieces, summed over all segmentations.

The pieces are those of a fixed, public vocabulary. Each language has its own probabilities for
them, learned from labelled texts by expectation maximisation. A word may be put together from
pieces in many ways; the forward algorithm adds up the probabilities of all of them, so no single
segmentation decides. Words are scored once for each slice of texts, all words side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm.rows import quoted, stored
from seclog.session import ship_package

#: Labelled documents learned from, for each language, on average.
SAMPLE = 2_000
#: Passes over the sample. The first one starts from equal probabilities.
PASSES = 3
#: Added to a piece's expected count, so that each language can spell every word.
LEAST_COUNT = 0.05
#: Texts worked on at once.
TEXTS = 2000
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")


class Pieces:
    """A vocabulary as a trie whose arcs, sorted by state and letter, are looked up for many places at once."""

    def __init__(self, pieces: list[str]):
        arcs: dict[tuple[int, str], int] = {}
        ends = {}
        for k, piece in enumerate(pieces):
            state = 0
            for letter in piece:
                state = arcs.setdefault((state, letter), len(arcs) + 1)
            ends[state] = k + 1
        keys = np.array([state << 21 | ord(letter) for state, letter in arcs], np.int64)
        order = np.argsort(keys)
        self.keys, self.states = keys[order], np.array(list(arcs.values()), np.int64)[order]
        self.piece = np.full(len(arcs) + 1, -1)
        self.piece[list(ends)] = list(ends.values())
        self.size = len(pieces) + 1  # piece 0 stands for any letter that the vocabulary lacks

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """States after one more letter, -1 where no piece goes on."""
        key = states << 21 | letters
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.states[at], -1)


class Lattice(NamedTuple):
    """All ways to spell some words, laid end to end: arcs from one place between letters to another, by end.

    ``rounds`` has the arcs' limits for the first letters of all words, the second letters and so on.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray
    rounds: np.ndarray


def lattice(words: list[str], pieces: Pieces) -> Lattice:
    """Every piece at every place of ``words``. A word begins with the vocabulary's mark for a blank."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    letters = np.frombuffer("".join(f"▁{w}" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    last = np.cumsum(lengths + 1) - 1  # a word of n letters has n + 1 places
    first = last - lengths
    places = np.delete(np.arange(last[-1] + 1), last)
    end_of = np.repeat(last, lengths)
    found = []
    at, states, width = np.arange(len(places)), np.zeros(len(places), np.int64), 0
    while len(at):
        states = pieces.step(states, letters[at + width])
        width += 1
        piece = np.where(states >= 0, pieces.piece[states], -1)
        if width == 1:
            piece = np.where(piece < 0, 0, piece)
        is_arc = piece >= 0
        found.append(np.stack([places[at[is_arc]], places[at[is_arc]] + width, piece[is_arc]]))
        on = (states >= 0) & (places[at] + width < end_of[at])
        at, states = at[on], states[on]
    start, end, piece = np.concatenate(found, 1)
    place = end - np.repeat(first, lengths + 1)[end]
    order = np.lexsort((end, place))
    return Lattice(start[order], end[order], piece[order], first, last, np.r_[0, np.cumsum(np.bincount(place)[1:])])


def summed(arcs: Lattice, scores: np.ndarray, into: np.ndarray, out_of: np.ndarray, backward: bool = False) -> np.ndarray:
    """Log-sums over all ways to each place, from the words' beginnings, or from their ends."""
    total = np.full((arcs.last[-1] + 1, *scores.shape[1:]), -np.inf)
    total[arcs.last if backward else arcs.first] = 0.0
    rounds = list(zip(arcs.rounds[:-1].tolist(), arcs.rounds[1:].tolist()))
    for a, b in reversed(rounds) if backward else rounds:
        to, value = into[a:b], total[out_of[a:b]] + scores[a:b]
        if backward:  # arcs of one round start at different places, each of them once at most for a word
            total[to] = np.logaddexp(total[to], value)
        else:
            new = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            total[to[new]] = np.logaddexp.reduceat(value, new)
    return total


def word_scores(words: list[str], pieces: Pieces, log_p: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, a row per word; ``log_p`` has a row per piece."""
    if not words:
        return np.zeros((0, log_p.shape[1]))
    arcs = lattice(words, pieces)
    return summed(arcs, log_p[arcs.piece], arcs.end, arcs.start)[arcs.last]


def expected_counts(words: list[str], times: np.ndarray, pieces: Pieces, log_p: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``words`` on average over all segmentations, in one language."""
    arcs = lattice(words, pieces)
    scores = log_p[arcs.piece]
    before = summed(arcs, scores, arcs.end, arcs.start)
    after = summed(arcs, scores, arcs.start, arcs.end, backward=True)
    word = np.searchsorted(arcs.last, arcs.end)
    share = np.exp(before[arcs.start] + scores + after[arcs.end] - before[arcs.last][word])
    return np.bincount(arcs.piece, share * times[word], pieces.size)


def load_pieces(path: str) -> list[str]:
    """Pieces of a SentencePiece model, without control signs and single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(k) for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]


@lru_cache(maxsize=1)
def compiled(vocabulary: Broadcast) -> Pieces:
    """The trie of a vocabulary, built once in each Python worker."""
    return Pieces(vocabulary.value)


class Languages(NamedTuple):
    """What is learned: names of languages and, for each of them, the pieces' log-probabilities and its share of documents."""

    names: list[str]
    vocabulary: Broadcast
    log_p: np.ndarray
    share: np.ndarray


def fit_languages(spark: SparkSession, docs: DataFrame, vocabulary: str, sample: int = SAMPLE, text: str = "text", lang: str = "lang", id_col: str = "doc_id") -> Languages:
    """Piece probabilities for each value of ``lang`` in ``docs``, with the pieces of the model file ``vocabulary``.

    Documents are drawn by a hash of their id and text, so that each language has about ``sample`` of them,
    or all if it has fewer. Tasks add up expected counts; only a table of languages by pieces, whose
    size does not depend on the documents, comes back. Rows without a language or a text teach nothing.
    """
    ship_package(spark)
    known = docs.select(F.col(quoted(lang)).alias("lang"), F.col(quoted(text)).alias("text"), F.xxhash64(F.col(quoted(id_col)), F.col(quoted(text))).alias("draw")
                        ).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(counts)
    pieces = spark.sparkContext.broadcast(load_pieces(vocabulary))
    size = len(pieces.value) + 1
    log_p = np.full((size, len(names)), -np.log(size))
    if names:
        rate = F.create_map(*[F.lit(v) for name in names for v in (name, min(1.0, sample / counts[name]))])
        drawn = stored(known.where(F.pmod("draw", F.lit(1 << 20)) < rate[F.col("lang")] * (1 << 20)).select("lang", "text"), "language-sample")
        for _ in range(PASSES):
            counted = np.full((size, len(names)), LEAST_COUNT)
            for r in piece_counts(drawn, names, pieces, log_p).collect():
                counted[:, names.index(r["lang"])] += np.frombuffer(r["counts"])
            log_p = np.log(counted / counted.sum(0))
    return Languages(names, pieces, log_p, np.array([counts[name] for name in names], float) / max(1, sum(counts.values())))


def piece_counts(docs: DataFrame, names: list[str], vocabulary: Broadcast, log_p: np.ndarray) -> DataFrame:
    """``lang, counts``: the expected counts of all pieces, a row for each language."""
    known = docs.sparkSession.sparkContext.broadcast(log_p)
    shape = pa.schema([("lang", pa.string()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, total = compiled(vocabulary), {}
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                codes, words = pd.factorize(np.array([w for t in texts for w in WORD.findall(t.lower())], dtype=object))
                if len(words):
                    found = expected_counts(list(words), np.bincount(codes), pieces, known.value[:, names.index(lang)])
                    total[lang] = total.get(lang, 0) + found
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([v.tobytes() for v in total.values()], pa.binary())], schema=shape)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[lang] = total.get(lang, 0) + np.frombuffer(counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([v.tobytes() for v in total.values()], pa.binary())], schema=shape)

    schema = "lang string, counts binary"
    return docs.mapInArrow(count, schema).repartition(len(names), "lang").mapInArrow(add, schema)


def tell_languages(docs: DataFrame, languages: Languages, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``: one scan, no shuffle.

    ``score`` is how likely the language is, among those learned. A text that is NULL or has no
    letter gets ``und`` and 0, and so does every text if no language was learned. Equal scores go
    to the language that comes first by name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = languages.vocabulary
    model = spark.sparkContext.broadcast((languages.names, languages.log_p, np.log(np.maximum(languages.share, 1e-9))))

    def tell(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, log_p, prior = model.value
        words = [WORD.findall((t or "").lower()) for t in texts]
        codes, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
        total = np.zeros((len(texts), len(names)))
        used = np.array([len(ws) > 0 and any(c.isalpha() for w in ws for c in w) for ws in words], bool) & (len(names) > 0)
        if used.any():
            scores = word_scores(list(distinct), compiled(vocabulary), log_p)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            some = lengths > 0
            total[some] = np.add.reduceat(scores[codes], (np.cumsum(lengths) - lengths)[some])
            total += prior
            total = np.exp(total - total.max(1, keepdims=True))
            total /= total.sum(1, keepdims=True)
        return [names[k] if u else UNKNOWN for k, u in zip(total.argmax(1) if names else used, used)], np.where(used, total.max(1, initial=0), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS):
                batch = whole.slice(at, TEXTS)
                found, scores = tell(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.col(quoted(text)).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
