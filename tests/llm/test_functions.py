"""The operators' inner functions against brute force, without a cluster."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from seclog.llm import bpe, license_scan, near_duplicates, neighbour_index, quality_trees, shards, toxic_spans
from seclog.llm.exact_copies import ContentTable


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_reference_library(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    known, own = tokenizers.Tokenizer.from_file(vocabulary), bpe.TokenAutomaton(*bpe.load_vocabulary(vocabulary))
    r = random.Random(1)
    parts = ["the", "ing", " ", "  ", "\n", "a", "aa", "é", "😀", "1", "²", "'s", "'ll", "!", "<|endoftext|>", "\t", "tion", "　", "中", "\x1c", "\x85"]
    texts = ["", "a" * 3000, " " * 2000 + "x"] + ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        ids = own.encode(text)
        assert ids == known.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_every_token_sequence_is_a_path_of_the_automaton(vocabulary):
    own = bpe.TokenAutomaton(*bpe.load_vocabulary(vocabulary))
    path = own.walk(b" antidisestablishmentarianism")
    assert all(own.arc(a, b) for a, b in itertools.pairwise(path))
    assert not own.arc(own.token[b"t"], own.token[b"h"])  # always merged into "th"


@pytest.mark.parametrize("rows", [1, 2, 7, 1000, 4097])
def test_shuffled_places_are_a_permutation_with_an_inverse(rows):
    places = shards.place_of(np.arange(rows), rows, 5)
    assert sorted(places) == list(range(rows))
    assert (shards.number_at(places, rows, 5) == np.arange(rows)).all()


def test_phrases_are_found_at_every_place_and_notices_despite_small_changes():
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.TEMPLATES, 4, 6, 0.75)
    text = "All rights reserved all RIGHTS reserved. cc by, x GNU General Public License"
    found = [(s[0], s[2]) for s in scanner.scan(license_scan.words_of(text)) if s[1]]
    assert found == [("reserved", 0), ("reserved", 3), ("cc-by", 6), ("gpl", 10)]
    notice = license_scan.TEMPLATES["bsd"][0].replace("modification", "any modification")
    assert "bsd" in {s[0] for s in scanner.scan(license_scan.words_of("x y " + notice))}
    assert scanner.scan(license_scan.words_of("the source of this and that in the license")) == []


def test_confirmed_links_equal_brute_force():
    r = random.Random(3)
    sets = [np.array(sorted(r.sample(range(40), r.randint(5, 30))), np.uint64) for _ in range(60)] + [np.arange(30, dtype=np.uint64)] * 2
    a, b = near_duplicates.confirmed(sets, 60)
    brute = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
             if 100 * len(set(sets[i]) & set(sets[j])) >= 60 * len(set(sets[i]) | set(sets[j]))}
    assert set(zip(a.tolist(), b.tolist())) == brute and brute


def test_estimates_follow_the_true_similarity():
    r = np.random.default_rng(2)
    seeds = r.integers(1, 2**63, 96).astype(np.uint64)
    pool = r.integers(1, 2**63, 3000).astype(np.uint64)
    errors = []
    for shared in (0, 500, 900):
        a, b = pool[:1000], np.concatenate([pool[:shared], pool[1000:2000 - shared]])
        packed = [np.frombuffer(near_duplicates.packed_bits(near_duplicates.minima(x, seeds)), np.uint8) for x in (a, b)]
        errors.append(near_duplicates.estimate(packed[0][None], packed[1][None])[0] - shared / (2000 - shared))
    assert np.abs(errors).max() < 0.25


def test_content_table_compares_whole_contents():
    table = ContentTable(slots=2)
    for k in range(500):
        table.add(str(k % 100).encode(), "", None if k < 100 else k, 1)
    assert len(table.records) == 100
    assert table.records[7][2:] == [407, 5]


def test_marginals_equal_enumeration():
    r = np.random.default_rng(4)
    e, change = r.standard_normal(5), r.standard_normal((2, 2))
    odds = toxic_spans.marginals(np.concatenate([e, [0.3]]), np.array([5, 1]), change)[0]
    weight = {t: np.exp(sum(x for x, k in zip(e, t) if k) + sum(change[p] for p in itertools.pairwise(t))) for t in itertools.product((0, 1), repeat=5)}
    for k in range(5):
        assert np.isclose(np.exp(odds[k]), sum(w for t, w in weight.items() if t[k]) / sum(w for t, w in weight.items() if not t[k]))
    assert np.isclose(odds[5], 0.3)


def test_trees_learn_a_rule_of_two_numbers():
    r = np.random.default_rng(6)
    x = r.random((4000, 5))
    y = ((x[:, 1] > 0.5) & (x[:, 3] < 0.7)).astype(float)
    trees = quality_trees.train(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert quality_trees.train(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_statistics_of_odd_texts_are_finite():
    for text in ("", " ", "\n\n", "é", "a" * 100_000):
        assert np.isfinite(quality_trees.statistics(text)).all()


def test_parts_are_balanced():
    x = np.random.default_rng(7).standard_normal((1024, 8)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    sizes = np.bincount(neighbour_index.balanced_parts(x, neighbour_index.neighbour_graph(x, 5), 8), minlength=8)
    assert sizes.max() <= 1.06 * 128 and sizes.sum() == 1024
