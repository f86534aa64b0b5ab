"""Removal of passages that repeat across a corpus, found by content-defined chunks.

A text is cut into words, and a rolling hash runs over the hashes of each word and the one before
it. A chunk begins where that hash is the least among its neighbours. This depends on a few words
only, so a passage is cut at the same places wherever it stands, whatever comes before it. The
words at the beginning of a chunk are its anchor.

Anchors only show where to look. From each one that stands elsewhere too, the two texts are
compared word by word to both sides, and all that agrees is one passage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import let, packed, quoted, stored, unpacked

#: A word with the blanks and line breaks after it. Every character is in one.
WORD = r"[^ \n]*+[ \n]++|[^ \n]++"
#: Words of an anchor, and neighbours on either side whose hashes are no less where a chunk begins.
GRAM, NEAR = 12, 4
#: Most words of a chunk. Only where the same words come again and again are chunks cut by this length.
CHUNK = 32
#: Words compared on either side of an anchor; where more agree, the next anchor takes over.
REACH = GRAM + CHUNK + 2


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def joined(words: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, end - start), "")


def rolled(words: Column) -> Column:
    """Hash of each word and the one before it."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i - 1)))


def chunk_starts(h: Column) -> Column:
    """Numbers of the words that begin a chunk, from the words' rolling hashes; the first word always does."""
    def is_least(x: Column, i: Column) -> Column:
        return reduce(lambda a, b: a & b, [t for d in range(1, NEAR + 1) for t in (x < F.get(h, i - d), x <= F.get(h, i + d))])

    def bounded(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda start, k: F.sequence(start, F.coalesce(F.get(starts, k + 1), F.size(h)) - 1, F.lit(CHUNK))))

    least = F.array_compact(F.transform(h, lambda x, i: F.when(is_least(x, i), i)))
    return F.when(F.size(h) > 1, let(F.concat(F.array(F.lit(0)), least), bounded)).otherwise(F.array().cast("array<int>"))


def anchors(words: Column) -> Column:
    """The first words of each chunk as ``array<struct<at, hash>>``."""
    return let(rolled(words), lambda h: F.transform(chunk_starts(h), lambda at: F.struct(
        at.alias("at"), F.xxhash64(F.get(words, at), F.slice(h, at + 2, GRAM - 1)).alias("hash"))))


def agreeing(words: Column, part: Column, start: Column, at: Column, min_chars: int) -> Column:
    """Runs ``first, end`` of ``words`` that equal ``part`` laid at ``start``, hold an anchor of ``at`` and have ``min_chars``."""
    differ = F.array_compact(F.transform(part, lambda word, i: F.when(~word.eqNullSafe(F.get(words, start + i)), i)))
    runs = let(F.concat(F.array(F.lit(-1)), differ, F.array(F.size(part))), lambda d: F.transform(F.sequence(F.lit(1), F.size(d) - 1), lambda k: F.struct(
        (start + F.get(d, k - 1) + 1).alias("first"), (start + F.get(d, k)).alias("end"))))
    return F.filter(runs, lambda r: (r["first"] < r["end"]) & F.exists(at, lambda a: (a >= r["first"]) & (a < r["end"]))
                    & ((r["end"] - r["first"] >= min_chars) | (F.length(joined(words, r["first"], r["end"])) >= min_chars)))


def without(words: Column, runs: Column) -> Column:
    """``rest, n``: the text of all words outside ``runs``, and how many passages that took out."""
    def gap(done: Column, first: Column) -> Column:
        return F.array(F.struct(done["end"].alias("first"), first.alias("end")))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"), F.array().cast("array<struct<first:int,end:int>>").alias("gaps"))
    merged = F.aggregate(F.array_sort(runs), start, lambda done, r: F.struct(
        F.greatest(done["end"], r["end"]).alias("end"), (done["n"] + F.when((r["first"] > done["end"]) | (done["n"] == 0), 1).otherwise(0)).alias("n"),
        F.when(r["first"] > done["end"], F.concat(done["gaps"], gap(done, r["first"]))).otherwise(done["gaps"]).alias("gaps")))
    return let(merged, lambda m: F.struct(F.array_join(F.transform(F.concat(m["gaps"], gap(m, F.size(words))), lambda g: joined(
        words, g["first"], g["end"])), "").alias("rest"), m["n"].alias("n")))


def remove_repeated_chunks(docs: DataFrame, text: str = "text", id_col: str = "doc_id", min_chars: int = 40) -> DataFrame:
    """All rows of ``docs`` with passages cut from ``text`` that stand at an earlier place too.

    Adds ``removed_chunks``, the number of passages cut, and ``removed_chars``. A passage is cut
    as far as it agrees with the first place of one of its anchors, by smallest id and then
    position, and when it has ``min_chars`` characters at least. Texts are compared word by
    word: those with equal hashes but different text stay. Empty texts stay empty and NULL
    stays NULL. Rows that repeat both id and text count as one document and stay alike. Rows
    without an id come first.

    Only hashes are shuffled to find what repeats. Anchors at the same distance from their
    first places share one part of the earlier text, which is fetched once and sent along to
    the documents that repeat it.
    """
    own = F.col(f"row.{quoted(text)}")
    whole = packed(docs).withColumn("doc", F.struct(F.col(f"row.{quoted(id_col)}").alias("id"), F.xxhash64(own).alias("print")))
    places = stored(whole.select("doc", F.explode(let(words_of(own), anchors)).alias("a")).select("doc", "a.at", "a.hash"), "anchor-places")
    repeated = places.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    places = stored(places.join(repeated, "hash"), "repeated-anchors")
    first = places.groupBy("hash").agg(F.min(F.struct("doc", "at")).alias("first"))
    start = F.greatest(F.min("at") - REACH, F.lit(0), F.col("shift"))
    matches = stored(places.join(first, "hash").where(F.struct("doc", "at") != F.col("first"))
                     .groupBy("doc", F.col("first.doc").alias("source"), (F.col("at") - F.col("first.at")).alias("shift"))
                     .agg(F.collect_set("at").alias("at"), start.alias("start"), (F.max("at") + REACH).alias("end"))
                     .select("doc", "at", "start", "source", (F.col("start") - F.col("shift")).alias("from"), (F.col("end") - F.col("shift")).alias("to")), "matches")
    wanted = matches.groupBy(F.col("source").alias("doc")).agg(F.collect_set(F.struct("from", "to")).alias("wanted"))
    # Taking the whole row here lets Spark shuffle the documents once for this join and the last one.
    parts = (whole.join(wanted, "doc")
             .select(F.col("doc").alias("source"), F.explode(let(let(F.col("row"), lambda row: words_of(row[text])), lambda words: F.transform(
                 "wanted", lambda w: F.struct(w["from"].alias("from"), w["to"].alias("to"), joined(words, w["from"], w["to"]).alias("part"))))).alias("p"))
             .select("source", "p.*").dropDuplicates(["source", "from", "to"]))
    repeats = matches.join(parts, ["source", "from", "to"]).groupBy("doc").agg(F.collect_list(F.struct("start", "at", "part")).alias("repeats"))
    kept = whole.join(repeats, "doc", "left").withColumn("cut", F.when(F.col("repeats").isNotNull(), let(words_of(own), lambda words: without(
        words, F.flatten(F.transform("repeats", lambda r: let(words_of(r["part"]), lambda part: agreeing(words, part, r["start"], r["at"], min_chars))))))))
    rest = F.coalesce("cut.rest", own)
    return unpacked(kept, docs.columns, **{
        text: rest, "removed_chunks": F.coalesce("cut.n", F.lit(0)), "removed_chars": F.coalesce(F.length(own) - F.length(rest), F.lit(0))})
