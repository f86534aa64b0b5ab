"""Periodic runs, languages and token alignment on made-up texts, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seclog.llm import queries as Q
from seclog.llm.languages import Pieces, expected_counts, fit_languages, load_pieces, tell_languages, word_scores
from seclog.llm.periodic_runs import collapse_runs, runs_in_texts
from seclog.llm.queries import PIECES, VOCABULARY, run_digests, vocabulary_path
from seclog.llm.token_alignment import align_tokens, shared_cuts

SCHEMA = "doc_id long, text string, lang string, runs int, block string, score string"


def plain_runs(words: list[str], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if j > i and len(part) >= max(min_length, min_repeats * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    r = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(r.randint(1, 4)):
            words = r.choices("abcd"[:r.randint(1, 4)], k=r.randint(0, 70))
            period = r.randint(1, 20)
            texts.append(" ".join(words[k % period] if len(words) > period and k > 9 else w for k, w in enumerate(words)))
        least = r.choice([(2, 3), (8, 4), (24, 3)])
        for text, found, left in zip(texts, *runs_in_texts(texts, *least)):
            runs = plain_runs(text.split(), *least)
            assert [tuple(f.values()) for f in found] == runs
            dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
            assert left == " ".join(w for k, w in enumerate(text.split()) if k not in dropped)


def test_runs_of_odd_texts(spark):
    rows = [(1, None, None, 5, "x", "y"), (2, "", "en", 5, None, None), (3, " a \t\x0b" * 30, None, None, None, None),
            (4, "a b " * 50_000, None, None, None, None), (4, "a b " * 50_000, None, None, None, None), (None, "once", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = sorted(collapse_runs(docs).collect(), key=str)
    found = {r["doc_id"]: (len(r["runs"]), r["collapsed"]) for r in out}
    assert len(out) == 6 and found == {1: (0, ""), 2: (0, ""), 3: (1, " a"), 4: (1, "a b"), None: (0, "once")}
    assert collapse_runs(docs.limit(0)).count() == 0


def test_run_that_repeats_most_is_reported(spark):
    # Both runs repeat 8 times and the last one 8 1/3 times, which a quotient in milli units tells apart too.
    text = " ".join(["a b c d"] * 8 + ["x"] + ["e f g h"] * 8 + ["y"] + ["k l m"] * 8 + ["k"])
    row = run_digests(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 66, 25, 3, 8333) and tuple(row[1])[1:6] == (0, None, None, None, None)
    assert row[0]["runs_sha256"] == hashlib.sha256(b"0,32,4\n33,32,4\n66,25,3\n").hexdigest()
    assert row[0]["collapsed_sha256"] == hashlib.sha256(b"a b c d x e f g h y k l m").hexdigest()


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(vocabulary_path(PIECES))


def test_word_scores_add_up_all_segmentations(pieces):
    trie, r = Pieces(pieces), np.random.default_rng(1)
    log_p = np.log(r.random((trie.size, 2)))
    number = {p: k + 1 for k, p in enumerate(pieces)}

    def plain(word, lang):
        text, total = "▁" + word, [1.0]
        for end in range(1, len(text) + 1):
            total.append(sum(total[start] * math.exp(log_p[number.get(text[start:end], 0), lang]) for start in range(end)
                             if text[start:end] in number or end - start == 1))
        return math.log(total[-1])

    words = ["the", "a", "straße", "ก\U0001f600x", "internationalisation"]
    assert np.allclose(word_scores(words, trie, log_p), [[plain(w, k) for k in (0, 1)] for w in words])
    # A word's score grows with a piece's log-probability as fast as the piece is used.
    times = np.arange(1.0, 6)
    used = expected_counts(words, times, trie, log_p[:, 0])
    for piece in np.flatnonzero(used)[:20]:
        more = log_p[:, :1].copy()
        more[piece] += 1e-5
        assert (word_scores(words, trie, more) - word_scores(words, trie, log_p[:, :1]))[:, 0] @ times / 1e-5 == pytest.approx(used[piece], abs=1e-3)


def test_languages_of_odd_texts(spark, pieces):
    # Two made-up languages that differ in their syllables.
    r = random.Random(2)
    syllables = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "en", "ber", "ung"]}
    rows = [(k, " ".join("".join(r.choices(syllables[lang], k=3)) for _ in range(20)), lang, None, None, None) for k, lang in enumerate(["xa", "xb"] * 30)]
    odd = [(100, None, "xa", 1, "b", "s"), (101, "", "xb", None, None, None), (102, "12 ½ !", "xa", None, None, None), (103, "KALOMI", None, None, None, None),
           (104, "schenber " * 30_000, None, None, None, None), (105, "kalo" * 9_000, None, None, None, None), (None, "ungen", None, None, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    learned = fit_languages(spark, docs, vocabulary_path(PIECES))
    out = {r["doc_id"]: r for r in tell_languages(docs, learned).collect()}
    assert len(out) == 67 and all(out[k]["lang_pred"] == lang and 0.9 < out[k]["score"] <= 1 for k, _, lang, *_ in rows)
    assert [out[k]["lang_pred"] for k in (100, 101, 102, 103, 104, 105, None)] == ["und", "und", "und", "xa", "xb", "xa", "xb"]
    assert out[100]["score"] == 0
    assert tell_languages(docs.limit(0), learned).count() == 0
    nothing = fit_languages(spark, docs.limit(0), vocabulary_path(PIECES))
    assert {r["lang_pred"] for r in tell_languages(docs, nothing).collect()} == {"und"}


def test_languages_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = Q.document_languages(spark, root)
    assert [f.dataType.simpleString() for f in found.schema] == ["bigint", "boolean", "string", "double"]
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.95


def test_shared_cuts():
    r = random.Random(3)
    for _ in range(300):
        a, b = (np.array([0, *sorted(r.sample(range(1, 90), r.randint(0, 60))), 90]) for _ in "ab")
        assert a[shared_cuts(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_alignment_equals_a_plain_merge(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from seclog.llm.bpe import byte_letters

    a, b = Tokenizer.from_file(vocabulary_path(VOCABULARY)), SentencePieceProcessor(model_file=vocabulary_path(PIECES))
    a.encode_special_tokens = True
    letters = byte_letters()
    spell_a = lambda k: bytes(letters[c] for c in a.id_to_token(k))
    spell_b = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    r = random.Random(4)
    parts = ["hello", " world", "  ", "\n\n", "größe", "中文", "😀", "▁", "<|endoftext|>", "</s>", "aaaaaaa", "don't", "1234", " the"]
    texts = [None, "", "x ▁", "long text " * 20_000, *["".join(r.choices(parts, k=r.randint(1, 9))) for _ in range(60)]]
    links, rows = Counter(), []
    for doc, text in enumerate(texts):
        tokens_a, tokens_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if not b"".join(map(spell_a, tokens_a)) == f" {text or ''}".encode() == b"".join(map(spell_b, tokens_b)):
            tokens_a, tokens_b = [], []
        i = j = at_a = at_b = 0
        groups, group, own = [], ([], []), []
        while i < len(tokens_a):
            own.append((tokens_a[i], tokens_b[j]))
            end_a, end_b = at_a + len(spell_a(tokens_a[i])), at_b + len(spell_b(tokens_b[j]))
            if end_a <= end_b:
                group[0].append(tokens_a[i])
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                group[1].append(tokens_b[j])
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        links.update(own)
        rows.append((doc, len(tokens_a), len(tokens_b), len(groups), len(own), ";".join(groups), own))
    most = {}
    for (_, token), n in links.items():
        most[token] = max(n, most.get(token, 0))
    expected = [(*row, sum(links[x] == most[x[1]] for x in own), sum(links[x] for x in own)) for *row, own in rows]
    docs = spark.createDataFrame([(k, t, None, 1, "b", None) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = align_tokens(docs, vocabulary_path(VOCABULARY), vocabulary_path(PIECES))
    assert sorted(map(tuple, found.collect())) == expected
    for none in (docs.limit(0), docs.where("text IS NULL")):
        assert [tuple(r)[1:] for r in align_tokens(none, vocabulary_path(VOCABULARY), vocabulary_path(PIECES)).collect()] == [(0, 0, 0, 0, "", 0, 0)] * none.count()
