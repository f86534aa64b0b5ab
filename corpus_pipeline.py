"""From raw documents to token sequences for training, stage by stage.

Each stage takes ``(spark, docs, root)``; its result is stored and read again by the next one.
``root`` holds the tables that go with the documents. All stages but the last keep the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm.bpe import Tokenizer
from seclog.llm.line_chunks import remove_repeated_chunks
from seclog.llm.near_duplicates import keep_one_of_each
from seclog.llm.quality_trees import fit_quality, score_quality
from seclog.llm.queries import vocabulary_path
from seclog.llm.rows import quoted, read_table, stored
from seclog.llm.source_mix import mix_sources

#: Documents that are less likely than this to be of good quality go.
LEAST_QUALITY = 0.5


#: Columns that the stages work on.
USED = ("doc_id", "text", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all other columns that no operator gives to its own."""
    return docs.toDF(*(c if c in USED else f"input {k}" for k, c in enumerate(docs.columns)))


def _as_before(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the result of an operator on ``_apart(docs)``."""
    return result.select(*(F.col(quoted(c if c in USED else f"input {k}")).alias(c) for k, c in enumerate(docs.columns)))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = fit_quality(docs, read_table(spark, root, "labels"))
    return _as_before(score_quality(_apart(docs), trees).where(F.col("quality_score") >= LEAST_QUALITY), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    return _as_before(remove_repeated_chunks(_apart(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _as_before(keep_one_of_each(_apart(docs)), docs)


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more than their size."""
    return _as_before(mix_sources(_apart(docs)), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to it."""
    tokenizer = Tokenizer(spark, vocabulary_path())
    text = F.coalesce("text", F.lit(""))
    tokens = docs.select("doc_id", "source", text.alias("text"), tokenizer.round_trip(text).alias("t"))
    return tokens.select("doc_id", "source", "t.tokens", F.size("t.tokens").alias("n_tokens"), (F.col("t.text") == F.col("text")).alias("exact"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_repeated_passages),
    ("minhash near-dedup", drop_near_duplicates),
    ("source mixing", balance_sources),
    ("bpe encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
