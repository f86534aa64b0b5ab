"""How the tokens of two vocabularies lie over one another in the same texts.

Both vocabularies cut a text at some common places. Divide and conquer finds them: within a
stretch, the end of one vocabulary's middle token is looked up among the other's ends by bisection,
and from there the search leaps on to the next common end. Both halves are searched in the same way;
a stretch without a common end is a leaf, one group of tokens. All stretches of a slice of texts
are halved side by side.

Tokens that overlap are linked. A table over the corpus says how often each pair is linked; it is
built from one table per block of documents, so a pair that is everywhere counts once for each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclog.llm.bpe import load_vocabulary
from seclog.llm.rows import quoted, stored
from seclog.session import ship_package

#: Characters of text that are encoded at once, and links in a block of documents; a longer text is taken alone.
CHARS, LINKS = 1 << 18, 1_000_000
#: Rows of which the texts are unpacked at once.
ROWS_AT_ONCE = 500
#: How vocabulary A splits a text before encoding: the pattern published with it.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ROWS = ("block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>, "
        "pairs array<struct<a:int,b:int,n:long>>")
SHAPE = pa.schema([("block", pa.string()), *((name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()),
                   ("links", pa.list_(pa.int32())), ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])))])


class Vocabularies:
    """A byte-level BPE vocabulary A and a vocabulary of pieces B, with the bytes that each token stands for.

    ``byte_level`` has what :func:`seclog.llm.bpe.load_vocabulary` reads; ``pieces`` is a SentencePiece model.
    """

    def __init__(self, byte_level: tuple, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.a_bytes, merges, special = byte_level
        made = [w for _, _, w in merges]
        if made != sorted(made):
            raise ValueError("token numbers must ascend in the order of merges")
        ranks = {label: k for k, label in enumerate(self.a_bytes) if k not in special.values()}
        self.a = Encoding("byte-level", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in ((k, self.b.id_to_piece(k)) for k in range(self.b.get_piece_size()))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table], np.int32) for table in (self.a_bytes, self.b_bytes))
        # How a token is written in a list of groups, by what follows it.
        self.names = [f"{k}{mark}" for k in range(len(self.a_bytes)) for mark in ",|"] + [f"{k}{mark}" for k in range(len(self.b_bytes)) for mark in ",;"]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Tokens of both vocabularies for each text, with a blank before it; none if they do not spell it."""
        found = []
        for t, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = f" {t or ''}"
            a = self.a.encode_ordinary(whole) if t else []
            same = t and b"".join(map(self.a_bytes.__getitem__, a)) == whole.encode() == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((a, b) if same else ([], []))
        return found


@lru_cache(maxsize=1)
def loaded(files: Broadcast) -> Vocabularies:
    """Both vocabularies, prepared once in each Python worker."""
    return Vocabularies(*files.value)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose value is in ``b`` too. Both ascend from the same first to the same last value."""
    def halved(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        wide = high - low > 1
        middle = (low + high)[wide] // 2
        return np.stack([low[wide], middle, middle, high[wide]])

    shared = np.zeros(len(a), bool)
    shared[[0, -1]] = True
    open_ = halved(np.array([0]), np.array([len(a) - 1]))
    while open_.size:
        low, middle, probe, high = open_
        at = np.searchsorted(b, a[probe])
        cut = b[at] == a[probe]
        shared[probe[cut]] = True
        # Nothing from the middle up to the probe is shared, so the left half ends at the middle.
        leap = probe.copy()
        leap[~cut] = np.searchsorted(a, b[at[~cut]])
        on = ~cut & (leap < high)
        open_ = np.concatenate([halved(low[~on], middle[~on]), halved(probe[cut], high[cut]), np.stack([low, middle, leap, high])[:, on]], 1)
    return np.flatnonzero(shared)


class Aligned(NamedTuple):
    """Tokens of some texts laid end to end: a row ``n_a, n_b, n_groups, n_links`` for each text, places of names in the order of writing, and all links."""

    counts: np.ndarray
    written: np.ndarray
    links: np.ndarray

    def groups(self, names: list[str]) -> list[str]:
        """Groups of each text, as ``a1,a2|b1;a3|b2,b3``."""
        ends = np.cumsum(self.counts[:, 0] + self.counts[:, 1]).tolist()
        return ["".join(map(names.__getitem__, self.written[s:e].tolist()))[:-1] for s, e in zip([0, *ends], ends)]


def align(tokens: list[tuple[list[int], list[int]]], v: Vocabularies) -> Aligned:
    n_a, n_b = (np.array([len(pair[k]) for pair in tokens], np.int64) for k in (0, 1))
    a, b = (np.array(list(chain.from_iterable(pair[k] for pair in tokens)), np.int32) for k in (0, 1))
    ends_a, ends_b = (np.cumsum(np.r_[0, sizes[ids]]) for sizes, ids in ((v.a_sizes, a), (v.b_sizes, b)))
    cuts_a = shared_cuts(ends_a, ends_b)
    cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
    text_ends = np.cumsum(n_a)
    n_groups = np.diff(np.searchsorted(cuts_a, np.r_[0, text_ends]))

    # In writing, each group has its tokens of A and then those of B.
    in_a, in_b = np.diff(cuts_a), np.diff(cuts_b)
    written = np.empty(len(a) + len(b), np.int32)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cuts_a[1:] - 1] = last_b[cuts_b[1:] - 1] = 1
    written[np.arange(len(a)) + np.repeat(cuts_b[:-1], in_a)] = 2 * a + last_a
    written[np.arange(len(b)) + np.repeat(cuts_a[1:], in_b)] = 2 * len(v.a_bytes) + 2 * b + last_b

    # Every end of either vocabulary closes one overlap; a shared end closes just one.
    only_b = np.ones(len(b), bool)
    only_b[cuts_b[1:] - 1] = False
    order = np.argsort(np.concatenate([ends_a[1:], ends_b[1:][only_b]]), kind="stable")
    ends_token_a = order < len(a)
    ends_token_b = np.concatenate([last_a == 1, np.ones(len(order) - len(a), bool)])[order]
    link_a, link_b = (ids[np.cumsum(ends) - ends] for ids, ends in ((a, ends_token_a), (b, ends_token_b)))
    return Aligned(np.stack([n_a, n_b, n_groups, n_a + n_b - n_groups], 1), written, link_a.astype(np.int64) << 32 | link_b)


def slices_of(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list, list]]:
    """Ids and texts, so many at once that they have ``chars`` characters; a longer text comes alone."""
    ids, texts, size = [], [], 0
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
        for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if texts and size + len(t or "") > chars:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(k)
            texts.append(t)
            size += len(t or "")
    if texts:
        yield ids, texts


def block_rows(parts: list[tuple[list, Aligned]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """A block's documents with their links as places in the block's table of pairs, and one row with that table."""
    block = uuid.uuid4().hex
    codes, distinct = pd.factorize(np.concatenate([part.links for _, part in parts]))
    at = 0
    for ids, part in parts:
        ends = np.cumsum(np.r_[0, part.counts[:, 3]])
        links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[at:at + ends[-1]], pa.int32()))
        at += ends[-1]
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * len(ids)), pa.array(ids, pa.int64()), *(pa.array(column) for column in part.counts.T),
            pa.array(part.groups(names), pa.string()), links, pa.nulls(len(ids), SHAPE.field("pairs").type)], schema=SHAPE)
    pairs = pa.StructArray.from_arrays([pa.array(x) for x in (
        (distinct >> 32).astype(np.int32), distinct.astype(np.int32), np.bincount(codes, minlength=len(distinct)))], ["a", "b", "n"])
    table = pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), pairs)
    yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.nulls(1, field.type) for field in list(SHAPE)[1:-1]), table], schema=SHAPE)


def rate_links(docs: pa.Table, table: pa.Table) -> pa.Table:
    """Adds up, for each document of a block, what the block's table says about its links."""
    order = np.argsort(table.column("place").to_numpy())
    count, best = (table.column(name).to_numpy()[order] for name in ("count", "best"))
    links = docs.column("links").combine_chunks()
    ends = np.r_[0, np.cumsum(docs.column("n_links").to_numpy())]
    places = links.flatten().to_numpy()

    def sums(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.r_[0, np.cumsum(values[places])][ends]).astype(np.int64))

    kept = docs.drop_columns(["block", "links"])
    return kept.append_column("n_best", sums(best)).append_column("count_sum", sums(count))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, keep: Callable[[Column], Column] = lambda groups: groups,
                 text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Token groups of every document, and how strongly its tokens are linked: ``doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum``.

    Vocabulary A is read from the ``tokenizers`` file ``byte_level`` and sees each text with a blank
    before it; B is the SentencePiece model ``pieces``. ``groups`` lists the tokens between shared
    ends as ``a1,a2|b1;a3|b2,b3``; ``keep`` may make something shorter of them before they are
    stored. Two tokens are linked where their bytes overlap. ``count_sum`` adds up how often the pairs
    of all a document's links are linked in the corpus; ``n_best`` counts links whose pair is the
    most frequent one of its token of B, ties included. Texts that are NULL or empty, or that the
    tokens do not spell exactly, have no tokens, no groups and no links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(pieces, "rb") as f:
        files = spark.sparkContext.broadcast((load_vocabulary(byte_level), f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, parts, links = loaded(files), [], 0
        for ids, texts in slices_of(batches, CHARS):
            parts.append((ids, align(v.encode(texts), v)))
            links += len(parts[-1][1].links)
            if links > LINKS:
                yield from block_rows(parts, v.names)
                parts, links = [], 0
        if parts:
            yield from block_rows(parts, v.names)

    aligned = stored(docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.col(quoted(text)).alias("text")).mapInArrow(run, ROWS)
                     .withColumn("groups", keep(F.col("groups"))), "token-groups")
    tables = aligned.where("pairs IS NOT NULL").select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair")).select("of_block", "place", "pair.*")
    counts = tables.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # A token of B overlaps each token of A at most once in this table, so its rows are bounded by the vocabulary.
    rated = counts.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("b"))).cast("int"))
    places = tables.join(rated, ["a", "b"]).select("of_block", "place", "count", "best")
    found = aligned.where("pairs IS NULL").drop("pairs")
    schema = T.StructType([f for f in found.schema if f.name not in ("block", "links")]).add("n_best", "long").add("count_sum", "long")
    return found.groupBy("block").cogroup(places.groupBy("of_block")).applyInArrow(rate_links, schema)
