"""Each stage of the document pipeline on made-up rows: NULLs, repeats, an empty table and names that operators use themselves."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

OWN = ["copy", "quality_score", "removed_chunks", "removed_chars", "component_id", "row", "id", "input 3"]
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in OWN)
WORDS = "river stone light garden window paper morning silver winter bridge music letter".split()


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(4)
    texts = [" ".join(r.choices(WORDS, k=3)) + f" {k} " + " ".join(f"w{r.randrange(9999)}" for _ in range(60)) for k in range(30)]
    texts += [texts[0], texts[1] + " more", None, "", " ", "x" * 50_000]
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 2}", *(f"{name} {k}" for name in OWN)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(k, 1, 0) for k in range(30)] + [(33, 0, 0), (34, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", P.STAGES[:-1])
def test_stages_keep_the_columns(spark, docs, root, name, stage):
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    found = out.collect()
    assert found and all(r[c] == f"{c} {r['doc_id']}" for r in found for c in OWN)
    assert stage(spark, docs.limit(0), root).count() == 0


def test_near_duplicates_and_repeats_go_once(spark, docs, root):
    kept = {r["doc_id"] for r in P.drop_near_duplicates(spark, docs, root).collect()}
    assert kept == set(range(36)) - {30, 31}


def test_last_stage_encodes_every_row(spark, docs, root):
    out = P.encode_texts(spark, docs, root)
    assert out.where("NOT exact").isEmpty() and out.count() == docs.count()
    assert P.encode_texts(spark, docs.limit(0), root).count() == 0
