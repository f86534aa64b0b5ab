"""Licence notices in documents, found with a generalised suffix automaton.

The automaton accepts every run of words of every template. A text streams through it once;
each word yields the longest run ending there that some template contains (the matching
statistics). Long matches that follow one another in text and template alike are chained into
spans, and a span that covers enough of its template is reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm.rows import quoted
from seclog.session import ship_package

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices as authors put them into files, by label. Wording may vary where a text is scanned.
TEMPLATES = {
    "apache-2.0": [
        "licensed under the apache license version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit": [
        "released under the mit license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "this work is licensed under the gnu general public license"],
    "cc-by": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4.0"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

SPANS = "doc_id long, n_words long, spans array<struct<label:string,phrase:boolean,first:long,last:long,coverage:double>>"

#: a-z, 0-9 and every byte of a non-ASCII character are kept, A-Z become a-z, the rest is blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Every run of words of the given sequences; states know where their runs end."""

    def __init__(self, sequences: list[list[int]]):
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for k, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((k, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.arcs.append(arcs)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.arcs) - 1

    def _split(self, source: int, word: int) -> int:
        """The state for exactly ``source``'s longest run and ``word``."""
        target = self.arcs[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._state(self.length[source] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = clone
        while source >= 0 and self.arcs[source].get(word) == target:
            self.arcs[source][word] = clone
            source = self.link[source]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new, source = self._state(self.length[last] + 1, {}, 0), last
        while source >= 0 and word not in self.arcs[source]:
            self.arcs[source][word] = new
            source = self.link[source]
        if source >= 0:
            self.link[new] = self._split(source, word)
        return new

    def state_of(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self.arcs[state][word]
        return state

    def matches(self, words: list[int | None]) -> Iterator[tuple[int, int, int]]:
        """``position, length, state`` of the longest match ending at each word that has one."""
        state = length = 0
        for at, word in enumerate(words):
            if word is None:
                state = length = 0
                continue
            while state and word not in self.arcs[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.arcs[state].get(word, 0)
            length = length + 1 if state else 0
            if state:
                yield at, length, state


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]], least_match: int, gap: int, least_coverage: float):
        self.names = [(label, True) for label in phrases] + [(label, False) for label, texts in templates.items() for _ in texts]
        texts = [words_of(t) for t in [*phrases.values(), *(t for ts in templates.values() for t in ts)]]
        self.ids = {w: k for k, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.sizes = [len(t) for t in texts]
        coded = [[self.ids[w] for w in t] for t in texts]
        self.automaton = auto = SuffixAutomaton(coded)
        self.least_match, self.gap, self.least_coverage = least_match, gap, least_coverage
        #: Phrases that end wherever the longest run of a state does, by state.
        self.ending: list[list[int]] = [[] for _ in auto.arcs]
        for k in range(len(phrases)):
            self.ending[auto.state_of(coded[k])].append(k)
        for state in sorted(range(1, len(auto.arcs)), key=auto.length.__getitem__):
            self.ending[state] += self.ending[auto.link[state]]

    def scan(self, words: list[bytes]) -> list[tuple]:
        """``label, phrase, first, last, coverage`` of every span, by position."""
        auto, out, chains = self.automaton, [], defaultdict(list)
        found = auto.matches(list(map(self.ids.get, words)))
        held = next(found, None)
        while held:
            (at, length, state), held = held, next(found, None)
            for k in self.ending[state if length == auto.length[state] else auto.link[state]]:
                out.append((*self.names[k], at - self.sizes[k] + 1, at, 1.0))
            if length >= self.least_match and not (held and held[0] == at + 1 and held[1] == length + 1):
                for k, end in sorted(auto.ends[state]):
                    if not self.names[k][1]:
                        self._chain(chains[k], at, end, length)
        for k, spans in chains.items():
            out += [(*self.names[k], first, last, covered / self.sizes[k]) for first, last, _, covered in spans if covered >= self.least_coverage * self.sizes[k]]
        return sorted(set(out), key=lambda s: (s[2], s[3], s[0], s[1]))

    def _chain(self, spans: list[list[int]], at: int, end: int, length: int) -> None:
        """Continue the last span if the match follows it in text and template, else begin one."""
        if spans:
            first, last, reached, covered = spans[-1]
            new = min(length, at - last, end - reached)
            if new > 0 and at - length - last <= self.gap:
                spans[-1] = [first, at, end, covered + new]
                return
        spans.append([at - length + 1, at, end, length])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES, least_match: int = 4,
                  gap: int = 6, least_coverage: float = 0.75, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, spans`` for every row of ``docs``: one scan, no shuffle.

    A span has its label, whether a phrase or a template gave it, its first and last word
    (counted from 0) and the share of the template it covers. Phrases count at every place
    they stand. Template matches have ``least_match`` words at least and may be ``gap``
    words apart. Words are runs of letters, digits and non-ASCII characters; case is
    ignored for A-Z. NULL counts as empty, and a text without notices has no spans.
    """
    ship_package(docs.sparkSession)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates, least_match, gap, least_coverage)
        fields = ("label", "phrase", "first", "last", "coverage")
        shape = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64()))))))])
        for batch in batches:
            counts, spans = [], []
            for t in batch.column(1):
                words = words_of(t.as_py() or "")
                counts.append(len(words))
                spans.append([dict(zip(fields, s)) for s in scanner.scan(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, shape.field(2).type)], schema=shape)

    return docs.select(F.col(quoted(id_col)).cast("long").alias("doc_id"), F.col(quoted(text)).alias("text")).mapInArrow(run, SPANS)
