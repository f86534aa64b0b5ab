"""Every corpus operator on rows made up for the test: copies, NULLs, empty texts, clashing columns."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seclog.llm import exact_copies, near_duplicates
from seclog.llm.bpe import Tokenizer
from seclog.llm.license_scan import scan_licenses
from seclog.llm.line_chunks import CHUNK, chunk_starts, remove_repeated_chunks, rolled, words_of
from seclog.llm.neighbour_index import search
from seclog.llm.quality_trees import fit_quality, score_quality
from seclog.llm.rows import let
from seclog.llm.shards import assign_shards
from seclog.llm.source_mix import mix_sources
from seclog.llm.toxic_spans import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, chunk string, row int, hash long, copy int, `odd.name` string"


def words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n)]


def sentence_text(r: random.Random, n: int) -> str:
    return " ".join(w + (". " if k % 6 == 5 else "") for k, w in enumerate(words(r, n)))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    passage = sentence_text(r, 70)
    base = words(r, 150)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (20, 70, 120)]
    rest = [sentence_text(r, 60) for _ in range(12)]
    return [" ".join(base), *near, *rest, rest[0].upper(), rest[0], f"{rest[1]}\n{passage}\n{rest[2]}", f"{rest[3]}\n{passage}", None, "", " \n", "one two", "one two", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 2}", "c", 1, 2, 3, "x") for k, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_join_to_the_text_and_chunks_are_bounded(docs):
    cut = docs.where("text IS NOT NULL").select("text", words_of(F.col("text")).alias("words")).select("text", "words", let(rolled(F.col("words")), chunk_starts).alias("starts"))
    for text, found, starts in cut.collect():
        assert "".join(found) == text
        assert all(0 < b - a <= CHUNK for a, b in itertools.pairwise([*starts, len(found)])) and starts[:1] == [0] * (len(found) > 1)


def test_cut_passages_equal_a_plain_comparison(spark):
    r = random.Random(21)
    passages = [[w + " " for w in words(r, r.randint(51, 90))] for _ in range(6)]
    texts = []
    for _ in range(25):
        parts = [[w + r.choice([" ", ". ", "\n"]) for w in words(r, r.randint(20, 60))] for _ in range(3)]
        first, second = r.sample(passages, 2)
        texts.append([*parts[0], *first, *parts[1], *(second if r.random() < 0.5 else []), *parts[2]])
    expected = []
    for k, text in enumerate(texts):
        gone = set()
        for earlier in texts[:k]:
            before = [0] * (len(earlier) + 1)
            for i, w in enumerate(text):
                now = [0] * (len(earlier) + 1)
                for j, other in enumerate(earlier):
                    if w == other:
                        now[j + 1] = before[j] + 1
                        if now[j + 1] > 50:
                            gone.update(range(i - now[j + 1] + 1, i + 1))
                before = now
        expected.append("".join(w for i, w in enumerate(text) if i not in gone))
    out = remove_repeated_chunks(spark.createDataFrame([(k, "".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id")
    assert [row["text"] for row in out.collect()] == expected


def test_repeated_passage_stays_only_in_its_first_document(docs, empty, texts):
    out = {r["doc_id"]: r for r in remove_repeated_chunks(docs).collect()}
    assert len(out) == len(texts) + 1
    first, second = (k for k, t in enumerate(texts) if t and t.count("\n") and len(t) > 9)
    assert out[second]["removed_chunks"] > 0 and out[4]["removed_chunks"] == 0 and out[4]["text"] == texts[4]
    assert len(out[second]["text"]) < len(texts[second]) and out[second]["removed_chars"] == len(texts[second]) - len(out[second]["text"])
    assert out[texts.index(None)]["text"] is None and out[0]["odd.name"] == "x" and out[0]["chunk"] == "c"
    assert remove_repeated_chunks(empty).count() == 0


@pytest.mark.parametrize("mark", [".", ""])
def test_passage_of_51_words_goes_whole(spark, mark):
    r = random.Random(5)

    def prose(n):
        return " ".join(w + (mark if k % 9 == 8 else "") for k, w in enumerate(words(r, n)))

    rows, expected = [], {}
    for k in range(0, 80, 2):
        passage, before, after = prose(51), prose(r.randint(0, 90)), prose(r.randint(1, 90))
        rows += [(k, f"{prose(40)} {passage} {prose(60)}"), (k + 1, f"{before} {passage} {after}")]
        expected[k], expected[k + 1] = rows[-2][1], f"{before} {after}"
    out = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in out} == expected


def shingles(text: str | None, n: int) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("block", [1000, 2])
def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    sets, label = [shingles(t, 5) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    out = [r for r in near_duplicates.near_duplicates(docs).collect() if r["doc_id"] is not None]
    assert {(r["doc_id"], r["component_id"], r["n_shingles"]) for r in out} == {(k, c, len(sets[k])) for k, c in enumerate(label)}
    assert len(out) == len(texts) + 1


def test_long_texts_outside_the_main_component_are_dealt_by_size(spark, monkeypatch):
    def rows_met(*_):
        return lambda rows: pd.DataFrame({"a": [len(rows)], "b": [0]})

    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)
    monkeypatch.setattr(near_duplicates, "link_block", rows_met)
    clusters = spark.createDataFrame([(1000 + k, 1000, 100) for k in range(40)], "doc_id long, cluster long, n_shingles long")
    plain = clusters.select("doc_id", F.lit(b"text").alias("text"))
    assert near_duplicates._cluster_links(clusters, plain, 5, 80).agg(F.max("a")).first()[0] < 20


def test_one_document_of_each_group_stays(docs, empty):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None in ids and 0 in ids and not {1, 2, 3} & set(ids)
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_exact_copies_with_buckets_that_are_split_again(docs, empty, texts):
    def lower(t):
        return re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
    out = exact_copies.find_copies(docs, bucket_bytes=2000).where("doc_id IS NOT NULL").collect()
    assert len(out) == len(texts) + 1
    for r in out:
        same = [k for k, t in enumerate(texts) if lower(t) == lower(texts[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same) + (5 in same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(lower(texts[r["doc_id"]]).encode()).hexdigest()
    assert exact_copies.find_copies(empty).count() == 0


def test_mix_reaches_its_weights_and_repeats(spark, docs, empty):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    one, two = (mix_sources(many, {"big": 1}, size=5000).groupBy("source").count().collect() for _ in range(2))
    assert one == two and len(one) == 1 and abs(one[0]["count"] - 5000) < 300
    rare = mix_sources(many, size=400_000, temperature=0.0).groupBy("source").count().collect()
    assert len(rare) == 2 and all(abs(r["count"] - 200_000) < 3000 for r in rare)
    assert mix_sources(docs).columns == docs.columns  # "copy" is replaced
    assert mix_sources(empty).count() == 0


def test_shards_are_even_and_gapless(docs, empty, texts):
    rows = assign_shards(docs.select("doc_id", "row"), 4).collect()
    assert len(rows) == len(texts) + 2
    slots = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert assign_shards(empty.select("doc_id"), 4).count() == 0


def test_search_finds_most_neighbours_and_skips_odd_vectors(spark):
    x = np.random.default_rng(8).standard_normal((1500, 16))
    x[700:900] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] + [1.0] * 15), (5200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    out = search(table, table.where("vec_id % 50 = 0")).collect()
    unit, found = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        found += len({r["vec_id"] for r in out if r["query_id"] == q} & set(np.lexsort((np.arange(1500), -near))[:5].tolist()))
    assert found >= 0.9 * 150 and {r["query_id"] for r in out} == set(range(0, 1500, 50))
    assert [r["vec_id"] for r in sorted(out, key=lambda r: r["rank"]) if r["query_id"] == 0] == [700, 701, 702, 703, 704]
    assert search(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
    assert search(table.where("vec_id < 0"), table).count() == 0


def test_tokens_decode_to_the_text(spark, docs):
    t = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = docs.select("text", t.encode(F.col("text")).alias("ids")).select("text", "ids", t.decode(F.col("ids")).alias("back"))
    assert out.where("back != coalesce(text, '') OR ids IS NULL").count() == 0
    both = docs.select("text", t.encode(F.col("text")).alias("ids"), t.round_trip(F.col("text")).alias("t"))
    assert both.where("t.text != coalesce(text, '') OR t.tokens != ids OR t IS NULL").count() == 0


def test_scores_learned_from_labels(spark, docs, empty):
    r = random.Random(12)
    # Made-up insult and noise, so that both labels have a cause.
    rows = [(k, " ".join(words(r, 40) + ["blockhead"] * (k % 3 == 0)) + " ###" * (20 * (k % 2)), k % 3 == 0, k % 2) for k in range(600)]
    labelled = spark.createDataFrame([(a, b) for a, b, _, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(a, 1 - d, int(c)) for a, _, c, d in rows], "doc_id long, quality int, toxic int")
    trees, field = fit_quality(labelled, labels), fit_toxicity(labelled, labels)
    good = {x["doc_id"]: x["quality_score"] for x in score_quality(labelled, trees).collect()}
    bad = {x["doc_id"]: x for x in score_toxicity(labelled, field).collect()}
    assert np.mean([(good[a] > 0.5) == (d == 0) for a, _, _, d in rows]) > 0.95
    assert np.mean([(bad[a]["score"] > 0.3) == c for a, _, c, _ in rows]) > 0.95
    span, text = bad[0]["spans"][0], rows[0][1]
    assert text[span["start"]:span["end"]] == "blockhead"
    assert score_quality(docs, trees).where("quality_score BETWEEN 0 AND 1").count() == docs.count()
    assert score_toxicity(docs, field).where("score BETWEEN 0 AND 1").count() == docs.count()
    nothing = fit_quality(empty, labels.limit(0)), fit_toxicity(empty, labels.limit(0))
    assert score_quality(empty, nothing[0]).count() == 0 and score_toxicity(docs, nothing[1]).where("score = 0.5").count() == docs.count()


def test_license_scan_of_odd_rows(docs, empty):
    assert scan_licenses(docs).where("spans IS NOT NULL AND n_words >= 0").count() == docs.count()
    assert scan_licenses(empty).count() == 0


def test_copies_of_one_text_are_not_brought_into_one_task(spark):
    # 200 tasks saw the same text; a bucket holds about ten copies of it.
    common, others = b"common text " * 8, [b"other %d" % k for k in range(40)]
    rows = [(common, "c", k, 3) for k in range(200)] + [(t, t.decode(), 500 + k, 1) for k, t in enumerate(others)] + [(common, "c", None, 1)]
    records = spark.createDataFrame(rows, exact_copies.RECORDS)
    found = exact_copies.spill(records, 1000, 2)
    assert found.groupBy("bucket").agg(F.sum(F.length("content")).alias("size")).agg(F.max("size")).first()[0] <= 1000
    total = found.groupBy("print").agg(F.sum("copies"), F.max("keep_id")).collect()
    assert {tuple(r) for r in total} == {("c", 601, 199), *((t.decode(), 1, 500 + k) for k, t in enumerate(others))}


def test_toxic_spans_fit_letters_with_a_longer_lower_case():
    from seclog.llm.toxic_spans import lowered

    assert lowered("\u0130ABC \u0130x \u00c9") == "\u0130abc \u0130x \u00e9"
