"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Minima of many hash functions over the set form its
signature, of which only the low bits are retained and packed. Documents whose full minima agree
in a band meet in a bucket; there, counting equal packed bits and correcting for chance agreement
estimates the similarity. Documents tied by such estimates form a cluster, and within clusters
every link is confirmed by the exact sizes of intersection and union.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.graph import components
from seclog.llm.rows import packed, quoted, stored, unpacked
from seclog.session import ship_package

#: 24 bands of 4 minima: documents of similarity 0.8 miss every band once in 300,000 pairs.
BANDS, ROWS = 24, 4
#: Low bits kept of each minimum.
BITS = 2
#: Estimates below this are not followed. Four standard errors under 0.8 for 96 minima of 2 bits.
LEAST_ESTIMATE = 0.6
#: Rows compared with one another in one task; larger groups are compared block by block.
BLOCK_ROWS = 1000
#: Shingles held by one block.
BLOCK_SHINGLES = 4_000_000

SIGNATURES = "doc_id long, n_shingles long, set_print binary, signature binary, bands array<long>"


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``words`` words.

    A-Z count as lower case; words end at ASCII white space. A text with fewer words is one
    shingle, a text without words none.
    """
    split = [t.lower().split() for t in texts]
    flat = [w for s in split for w in s]
    if not flat:
        return [np.empty(0, np.uint64)] * len(texts)
    hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False)
    sets, start = [], 0
    for s in split:
        h = hashes[start:start + len(s)]
        start += len(s)
        width = min(words, len(s))
        total = np.full(max(0, len(s) - width + 1) if width else 0, width, np.uint64)
        for k in range(width):
            total = _scrambled(total + h[k:k + len(total)])
        sets.append(np.unique(total))
    return sets


def minima(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The least hash of the set under each seed's hash function, 32 bits each."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(shingles, max(1, len(shingles) // 2000)):
        least = np.minimum(least, ((part[:, None] ^ seeds) * (seeds | np.uint64(1))).min(0))
    return least >> np.uint64(32)


def packed_bits(mins: np.ndarray) -> bytes:
    low = (mins[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(low.astype(np.uint8).ravel()).tobytes()


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, row by row, corrected for low bits that agree by chance."""
    differ = np.unpackbits(a ^ b, axis=-1).reshape(*a.shape[:-1], -1, BITS).any(-1)
    chance = 0.5 ** BITS
    return ((1 - differ.mean(-1)) - chance) / (1 - chance)


def sign(words: int):
    """For ``mapInArrow``: signature and band keys of every text."""
    seeds = np.random.default_rng(71).integers(1, 2**63, BANDS * ROWS).astype(np.uint64)
    shape = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_print", pa.binary()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                out = []
                for doc_id, s in zip(batch.column(0).to_pylist(), shingle_sets([t or b"" for t in batch.column(1).to_pylist()], words)):
                    if len(s):
                        m = minima(s, seeds)
                        bands = np.arange(BANDS, dtype=np.uint64)
                        for row in m.reshape(BANDS, ROWS).T:
                            bands = _scrambled(bands * np.uint64(0x9E3779B97F4A7C15) + row)
                        out.append((doc_id, len(s), blake2b(s.tobytes(), digest_size=16).digest(), packed_bits(m), bands.astype(np.int64)))
                    else:
                        out.append((doc_id, 0, None, None, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), shape)], schema=shape)
    return run


def least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row it reaches over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def tie_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over rows sorted by bucket: ties each row to the first it resembles.

    Each row of a bucket meets each other one; one tie per row is handed on, not the pairs.
    """
    held: list[pa.RecordBatch] = []

    def ties(rows: pa.Table) -> pa.RecordBatch:
        key, doc = rows.column("key").to_numpy(), rows.column("doc_id").to_numpy()
        sig = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(key), -1)
        a, b, at, step = [], [], np.arange(len(key)), 1
        while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):
            close = at[estimate(sig[at], sig[at + step]) >= LEAST_ESTIMATE]
            a.append(close)
            b.append(close + step)
            step += 1
        label = least_labels(len(key), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(key))
        tied = label != np.arange(len(key))
        return pa.RecordBatch.from_pydict({"a": doc[tied], "b": doc[label[tied]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows = pa.Table.from_batches(held)
        key = rows.column("key").to_numpy()
        whole = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if whole:
            yield ties(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield ties(pa.Table.from_batches(held))


def confirmed(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs with 100 * intersection >= ``percent`` * union, from exact counts."""
    n, size = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
    else:
        _, which, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), size)
        shared = seen[which] > 1
        _, which = np.unique(which[shared], return_inverse=True)
        owner = owner[shared]
        order = np.argsort(which, kind="stable")
        which, owner = which[order], owner[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(which[-1]) + 1 if len(which) else 0, 4096):
            lo, hi = np.searchsorted(which, (low, low + 4096))
            grid = np.zeros((n, 4096), np.float32)
            grid[owner[lo:hi], which[lo:hi] - low] = 1
            common += grid @ grid.T
    common = common.astype(np.int64)
    union = size[:, None] + size - common
    return np.nonzero(np.triu(100 * common >= percent * union, 1))


def link_block(words: int, percent: int):
    """For ``applyInPandas``: ties every document of a block to the smallest id it is linked with."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
        if len(rows) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = confirmed(shingle_sets(rows["text"].tolist(), words), percent)
        label, doc = least_labels(len(rows), a, b), rows["doc_id"].to_numpy()
        tied = label != np.arange(len(rows))
        return pd.DataFrame({"a": doc[tied], "b": doc[label[tied]]})
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their shingle sets have a similarity of ``percent`` / 100 or
    more; ``component_id`` is the smallest id reachable over links, and that document is kept.
    Texts that are NULL or without words have no shingles and no links. Rows that repeat an id
    share its links. Rows without an id are kept and belong to no component.

    Equal sets take part once. No pairs are listed: buckets and clusters hand on one tie per
    row, and groups beyond a block's size are compared block by block.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary").alias("text"))
    signed = stored(plain.mapInArrow(sign(words), SIGNATURES), "signatures")
    sets = stored(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_print")
                  .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"), F.min("bands").alias("bands")), "distinct-sets")

    near = components(_bucket_ties(sets))
    clusters = near.join(near.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    links = _cluster_links(clusters.join(sets.select("doc_id", "n_shingles"), "doc_id"), plain, words, percent)
    linked = components(links).select(F.col("node").alias("doc_id"), F.col("component"))
    of_set = sets.select("set_print", "doc_id").join(linked, "doc_id", "left").select("set_print", F.coalesce("component", "doc_id").alias("component"))
    found = signed.select("doc_id", "n_shingles", "set_print").join(of_set, "set_print", "left")
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _bucket_ties(sets: DataFrame) -> DataFrame:
    """Ties ``a, b`` between documents that meet in a bucket and have a close estimate.

    In a bucket of more than ``BLOCK_ROWS`` every document is tied to the smallest one, which
    only makes clusters larger: links are confirmed later.
    """
    rows = sets.select("doc_id", "signature", F.explode("bands").alias("key"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    met = stored(rows.join(sizes, "key"), "buckets")
    small = (met.where(F.col("n") <= BLOCK_ROWS).select("key", "doc_id", "signature")
             .repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(tie_buckets, "a long, b long"))
    return small.union(met.where(F.col("n") > BLOCK_ROWS).select(F.col("doc_id").alias("a"), F.col("least").alias("b")))


def _cluster_links(clusters: DataFrame, plain: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` that connect all documents linked within each cluster.

    A cluster beyond a block's size is dealt into blocks. After each block is linked within
    itself, most of such a cluster is usually one component; what lies outside the largest
    one then meets every block. Every pair is thus compared or already connected.
    """
    needed = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = clusters.groupBy("cluster").agg(needed.alias("blocks"))
    spread = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = stored(clusters.join(sizes, "cluster").withColumn("block", spread).join(plain, "doc_id").select("cluster", "blocks", "block", "doc_id", "n_shingles", "text"), "cluster-texts")
    within = stored(members.groupBy("cluster", "block").applyInPandas(link_block(words, percent), "a long, b long"), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return within
    parts = components(within).select(F.col("node").alias("doc_id"), "component")
    placed = stored(large.select("cluster", "blocks", "block", "doc_id", "n_shingles").distinct().join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "placed")
    main = (placed.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    outside = placed.join(main, "cluster").where("component != main")
    groups = outside.groupBy("cluster").agg(needed.alias("groups"))
    others = outside.join(groups, "cluster").select("doc_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("meets"), F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("groups")).cast("int").alias("group"))
    left = large.join(groups, "cluster").select("cluster", F.col("block").alias("meets"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "doc_id", "text")
    right = large.join(others, "doc_id").select("cluster", "meets", "group", "doc_id", "text")
    across = left.union(right).groupBy("cluster", "meets", "group").applyInPandas(link_block(words, percent), "a long, b long")
    return within.union(across)


def keep_one_of_each(docs: DataFrame, text: str = "text", id_col: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay: one for each group of near duplicates, and one for each repeated id."""
    found = near_duplicates(docs, words, percent, text, id_col).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    rows = packed(docs).withColumn("id", F.col(f"row.{quoted(id_col)}").cast("long"))
    once = rows.join(found.withColumnRenamed("doc_id", "id"), "id", "left_semi").dropDuplicates(["id"])
    return unpacked(once.select("row").union(rows.where("id IS NULL").select("row")), docs.columns)
