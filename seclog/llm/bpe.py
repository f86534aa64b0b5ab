"""Byte-level BPE as a deterministic automaton over tokens.

Merging a pair u, v into a token w changes which tokens may follow which: the arc v is cut from
the state reached by u, and w leads on from every state that led to u. Applying this gadget for
every merge, in order, gives an automaton with one state per last token that accepts exactly the
token sequences BPE produces. Encoding a word is then a walk: from each place
the longest token whose arc exists continues the path, unless no way leads on from there. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seclog.session import ship_package


#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words whose tokens a task remembers.
REMEMBERED = 400_000
#: Texts handed back at once, so a task holds the tokens of few texts only.
TEXTS_AT_ONCE = 500


def split_pattern() -> re.Pattern:
    """How a text is split before encoding; tokens never cross these pieces.

    English endings, letters, numbers and other signs stay together, each with one blank before
    it; white space is a piece of its own but for its last blank.
    """
    # Python's patterns look up characters up to U+FFFF in a table, but search lists of ranges for others.
    near, far = {"L": "", "N": ""}, {"L": "", "N": ""}
    for kind, found in groupby(map(chr, range(sys.maxunicode + 1)), lambda c: (unicodedata.category(c)[0], c > "\uffff")):
        if kind[0] in near:
            found = list(found)
            (far if kind[1] else near)[kind[0]] += f"\\U{ord(found[0]):08x}-\\U{ord(found[-1]):08x}"
    is_far = r"\U00010000-\U0010ffff"
    letters, numbers = (f"(?:[{near[k]}]+|(?=[{is_far}])[{far[k]}]+)+" for k in near)
    signs = f"(?:[^{SPACE}{near['L']}{near['N']}{is_far}]+|(?=[{is_far}])[^{far['L']}{far['N']}])+"
    return re.compile(rf" ?{letters}| ?{numbers}|'(?:[stmd]|re|ve|ll)| ?{signs}|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Words(dict):
    """Tokens of pre-split words, worked out on first use."""

    def __init__(self, walk):
        super().__init__()
        self.walk = walk

    def __missing__(self, word: str) -> list[int]:
        tokens = self[word] = self.walk(word.encode())
        return tokens


class TokenAutomaton:
    """States are last tokens; an arc says that a token may follow."""

    def __init__(self, labels: list[bytes], merges: list[tuple[int, int, int]], special: dict[str, int]):
        self.labels, self.special = labels, special
        self.token = {label: k for k, label in enumerate(labels) if k not in special.values()}
        self.longest = max(map(len, self.token), default=1)
        self.born = [-1] * len(labels)
        self.parts: list[tuple[int, int]] = [(k, k) for k in range(len(labels))]
        self.cut: dict[tuple[int, int], int] = {}
        for turn, (u, v, w) in enumerate(merges):
            self._gadget(turn, u, v, w)
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words = Words(self.walk)
        self.pieces = split_pattern()
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def _gadget(self, turn: int, u: int, v: int, w: int) -> None:
        """Cut the arc u to v; w inherits the arcs into u and those out of v as they are at this turn."""
        self.cut[u, v] = turn
        self.born[w], self.parts[w] = turn, (u, v)

    def arc(self, state: int, token: int) -> bool:
        """Whether ``token`` leaves ``state``; worked out on first use, then read from the table.

        An arc of a merged token was inherited, at its merge, from the arc between the parts
        that touch. Following it back to bytes, it exists unless some gadget had cut it by
        then. Within one merge the left pair goes first.
        """
        known = self.arcs.get((state, token))
        if known is None:
            x, y, by = state, token, len(self.cut)
            while not (known := self.cut.get((x, y), by) < by) and (self.born[x] >= 0 or self.born[y] >= 0):
                if self.born[x] > self.born[y]:
                    by, x = self.born[x], self.parts[x][1]
                else:
                    by, y = self.born[y] + 1, self.parts[y][0]
            self.arcs[state, token] = known = not known
        return known

    def walk(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word."""
        whole = self.token.get(word)
        if whole is not None:
            return [whole]
        path: list[int] = []
        start, stop, dead = 0, len(word), set()
        while start < len(word):
            for end in range(min(stop, start + self.longest), start, -1):
                token = self.token.get(word[start:end])
                if token is not None and end not in dead and (not path or self.arc(path[-1], token)):
                    path.append(token)
                    start, stop = end, len(word)
                    break
            else:  # only one path leads to each place, so a place without a way on is never right
                dead.add(start)
                stop = start - 1
                start -= len(self.labels[path.pop()])
        return path

    def encode(self, text: str) -> list[int]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.arcs.clear()
        parts = self.marks.split(text) if self.marks else [text]
        return list(chain.from_iterable(
            [self.special[part]] if k % 2 else chain.from_iterable(map(self.words.__getitem__, self.pieces.findall(part)))
            for k, part in enumerate(parts)))

    def decode(self, tokens) -> str:
        return spelled(self.labels, tokens)


def spelled(labels: list[bytes], tokens) -> str:
    """Text of a token sequence; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(labels.__getitem__, tokens)).decode(errors="replace")


@lru_cache(maxsize=1)
def compiled(vocabulary: Broadcast) -> TokenAutomaton:
    """The automaton of a vocabulary, compiled once in each Python worker and kept for its next tasks."""
    return TokenAutomaton(*vocabulary.value)


def load_vocabulary(path: str) -> tuple:
    """Arguments of :class:`TokenAutomaton` from a byte-level BPE file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    letters, model = byte_letters(), stored["model"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    labels = [b""] * (1 + max([*model["vocab"].values(), *special.values()]))
    for text, k in model["vocab"].items():
        labels[k] = bytes(letters[c] for c in text)
    for text, k in special.items():
        labels[k] = text.encode()
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return labels, [(model["vocab"][u], model["vocab"][v], model["vocab"][u + v]) for u, v in pairs], special


def slices(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    return (part[at:at + TEXTS_AT_ONCE] for part in parts for at in range(0, len(part), TEXTS_AT_ONCE))


class Tokenizer:
    """Column functions that encode and decode with one vocabulary.

    The vocabulary is read once, where the job starts, and broadcast; its size is fixed. Each
    Python worker compiles the automaton once and remembers a bounded number of words.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        vocabulary = spark.sparkContext.broadcast(load_vocabulary(path))

        @F.pandas_udf("array<int>")
        def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = compiled(vocabulary)
            for texts in slices(parts):
                yield pd.Series([np.array(automaton.encode(t or ""), np.int32) for t in texts])

        @F.pandas_udf("string")
        def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            labels = vocabulary.value[0]
            for rows in slices(parts):
                yield pd.Series([spelled(labels, t) if t is not None else None for t in rows])

        @F.pandas_udf("tokens array<int>, text string")
        def round_trip(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton = compiled(vocabulary)
            for texts in slices(parts):
                tokens = [automaton.encode(t or "") for t in texts]
                yield pd.DataFrame({"tokens": [np.array(t, np.int32) for t in tokens], "text": [automaton.decode(t) for t in tokens]})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids of each text; NULL counts as empty and gives no tokens."""
        return self._encode(text)

    def decode(self, tokens: Column) -> Column:
        """Text of each list of token ids; NULL stays NULL."""
        return self._decode(tokens)

    def round_trip(self, text: Column) -> Column:
        """``tokens`` of each text and the ``text`` they decode to, in one pass; NULL counts as empty."""
        return self._round_trip(text)
