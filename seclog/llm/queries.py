"""Corpus jobs over the delivered tables; each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm.bpe import Tokenizer
from seclog.llm.exact_copies import find_copies
from seclog.llm.languages import fit_languages, tell_languages
from seclog.llm.license_scan import scan_licenses
from seclog.llm.line_chunks import remove_repeated_chunks
from seclog.llm.near_duplicates import near_duplicates
from seclog.llm.neighbour_index import search
from seclog.llm.periodic_runs import collapse_runs
from seclog.llm.quality_trees import fit_quality, score_quality
from seclog.llm.rows import held_out, read_table
from seclog.llm.shards import assign_shards
from seclog.llm.source_mix import mix_sources
from seclog.llm.token_alignment import align_tokens
from seclog.llm.toxic_spans import fit_toxicity, score_toxicity

#: Vocabulary files within the folder that TOKENIZER_DIR names.
VOCABULARY, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_line_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that stand elsewhere in the corpus too."""
    return remove_repeated_chunks(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document, with the share of the best-matched notice."""
    found = scan_licenses(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.least(F.lit(1.0), F.array_max(F.transform("spans", lambda s: s["coverage"]))), F.lit(0.0)).alias("score"), "spans")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=4, percent=80)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which of equal texts stays, for every document."""
    return find_copies(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A corpus as large as the input in which small sources weigh more than their size."""
    return mix_sources(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    trees = fit_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs, trees).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = Tokenizer(spark, vocabulary_path())
    tokens = read_table(spark, root, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("t"))
    return tokens.select(
        "doc_id", F.size("t.tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("t.tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("t.text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document with its offending places."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    field = fit_toxicity(docs, read_table(spark, root, "labels"))
    return score_toxicity(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a global shuffle over eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).cast("long").alias("text_crc32"))
    return assign_shards(rows, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold that name theirs."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    languages = fit_languages(spark, docs.where(~held_out(F.col("doc_id"))), vocabulary_path(PIECES))
    return tell_languages(docs, languages).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies lie over one another in every document."""
    def digest(groups):
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    found = align_tokens(read_table(spark, root, "documents"), vocabulary_path(), vocabulary_path(PIECES), digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document: how many periodic runs it has, the run that repeats most often, and digests of all runs and of the text without repeats.

    Of runs that repeat equally often, the first one counts, then the one with the shortest period.
    """
    def more(a, b):
        """Whether ``b`` repeats more often than ``a``, compared as exact fractions."""
        return a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"])

    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda a, b: F.when(more(a, b), b).otherwise(a))
    found = collapse_runs(docs).withColumn("best", best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
