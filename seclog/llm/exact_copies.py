"""Exact deduplication by Grace hash partitioning.

Each task first folds the copies it sees into one record per text. The records are then
partitioned by hash into spill files in the shared folder; a bucket too large for a table in
memory is partitioned again by the next digits of the hash, until every bucket fits. Where a bucket
is too large since many tasks saw the same text, its records are dealt out and folded again. A bucket's
task inserts its records into an open-addressing table that compares complete texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import lower_ascii, quoted, stored
from seclog.session import ship_package

RECORDS = "content binary, print string, keep_id long, copies long"
FOLDED = pa.schema([("content", pa.binary()), ("print", pa.string()), ("keep_id", pa.int64()), ("copies", pa.int64())])
#: Records a table hands on at once, in bytes of text.
BATCH_BYTES = 8 << 20


class ContentTable:
    """Open addressing with linear probing; a slot matches only when the whole content does."""

    def __init__(self, slots: int = 1 << 10):
        self.slots = np.full(slots, -1, np.int64)
        self.hashes: list[int] = []
        self.records: list[list] = []  # content, print, largest id, copies
        self.bytes = 0

    def add(self, content: bytes, mark: str, doc_id: int | None, copies: int) -> None:
        h = xxhash.xxh3_64_intdigest(content)
        last = len(self.slots) - 1
        at = h & last
        while (k := self.slots[at]) >= 0:
            if self.hashes[k] == h and self.records[k][0] == content:
                found = self.records[k]
                found[2] = max((x for x in (found[2], doc_id) if x is not None), default=None)
                found[3] += copies
                return
            at = (at + 1) & last
        self.slots[at] = len(self.records)
        self.hashes.append(h)
        self.records.append([content, mark, doc_id, copies])
        self.bytes += len(content)
        if 2 * len(self.records) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        last = len(self.slots) - 1
        for k, h in enumerate(self.hashes):
            at = h & last
            while self.slots[at] >= 0:
                at = (at + 1) & last
            self.slots[at] = k

    def batches(self) -> Iterator[pa.RecordBatch]:
        start = size = 0
        for k, r in enumerate(self.records):
            size += len(r[0])
            if size >= BATCH_BYTES or k == len(self.records) - 1:
                part = self.records[start:k + 1]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), FOLDED)], schema=FOLDED)
                start, size = k + 1, 0


def fold_copies(table_bytes: int):
    """For ``mapInArrow``: one record per distinct text, handed on whenever the table is full."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            for row in zip(*(batch.column(k) for k in range(4))):
                table.add(*(x.as_py() for x in row))
                if table.bytes > table_bytes:
                    yield from table.batches()
                    table = ContentTable()
        yield from table.batches()
    return fold


def inserted(rows: pa.Table) -> ContentTable:
    table = ContentTable()
    for batch in rows.select(FOLDED.names).to_batches(max_chunksize=1000):
        for row in zip(*(batch.column(k) for k in range(4))):
            table.add(*(x.as_py() for x in row))
    return table


def fold_part(rows: pa.Table) -> pa.Table:
    """For ``applyInArrow``: one record per distinct text of a part of a bucket."""
    folded = pa.Table.from_batches(inserted(rows).batches(), schema=FOLDED)
    return folded.append_column("bucket", pa.array([rows.column("bucket")[0].as_py()] * len(folded), pa.string()))


def spill(records: DataFrame, bucket_bytes: int, first_buckets: int) -> DataFrame:
    """``records`` with the ``bucket`` each belongs to; a bucket beyond ``bucket_bytes`` has a single record.

    Buckets that are too large are written again. Those with several texts are spread over 16
    more each. Copies of a single text are dealt into parts that fit, two records or more in
    each, and every part is folded into one record.
    """
    level, fitting, buckets = 0, [], first_buckets
    rest = stored(records.withColumn("bucket", F.concat_ws(".", F.pmod(F.xxhash64(F.lit(0), "content"), F.lit(buckets)))), "spill-0")
    while True:
        sizes = rest.groupBy("bucket").agg(F.sum(F.length("content")).alias("bytes"), F.count(F.lit(1)).alias("n"), F.min("print").alias("low"), F.max("print").alias("high"))
        large = stored(sizes.where((F.col("bytes") > bucket_bytes) & (F.col("n") > 1)).select(
            "bucket", (F.col("low") == F.col("high")).alias("same"), F.least(F.ceil(F.col("bytes") / bucket_bytes), F.floor(F.col("n") / 2)).alias("parts")), "large-buckets")
        if large.isEmpty():
            return _union([*fitting, rest])
        level += 1
        fitting.append(rest.join(large, "bucket", "left_anti"))
        again = F.concat_ws(".", "bucket", F.pmod(F.xxhash64(F.lit(level), "content"), F.lit(16)))
        spread = rest.join(large.where("NOT same"), "bucket", "left_semi").withColumn("bucket", again)
        dealt = rest.join(large.where("same"), "bucket").withColumn("part", F.pmod(F.xxhash64(F.lit(level), "keep_id", "copies"), F.col("parts")))
        folded = dealt.drop("same", "parts").groupBy("bucket", "part").applyInArrow(fold_part, f"{RECORDS}, bucket string")
        rest = stored(spread.unionByName(folded), f"spill-{level}")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def find_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id", bucket_bytes: int = 48 << 20) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts as empty. Of
    equal texts the row with the largest id stays. Rows without an id never stay where another
    has one. Rows that repeat an id and its text are all marked as kept and counted each.

    Texts are shuffled once, one copy per task that holds them; the verdicts return to the
    documents by their digest.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), lower_ascii(F.col(quoted(text))).alias("content"))
    marked = plain.withColumn("print", F.sha2("content", 256))
    records = (marked.select(F.col("content").cast("binary").alias("content"), "print", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
               .mapInArrow(fold_copies(bucket_bytes), RECORDS))
    size = plain.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    buckets = spill(records, bucket_bytes, 1 + int(2 * size / bucket_bytes))

    def merge(rows: pa.Table) -> pa.Table:
        table = inserted(rows)
        return pa.table({"print": [r[1] for r in table.records], "keep_id": pa.array([r[2] for r in table.records], pa.int64()),
                         "group_size": pa.array([r[3] for r in table.records], pa.int64())})

    groups = buckets.groupBy("bucket").applyInArrow(merge, "print string, keep_id long, group_size long")
    return (marked.select("doc_id", "print").join(groups, "print")
            .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), F.col("print").alias("text_sha256")))
