"""Counting word pieces by greedy longest match, without building the pieces.

The vocabulary becomes a trie. Where a word leaves the trie, a failure link
leads to the state that greedy matching would be in after giving out the
pieces found so far, and how many those are is known beforehand. So each word
is read once, from left to right.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import AT_ONCE, packed, unpacked

#: The parts of a text that pieces never cross: contractions, letters, single digits, other signs.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Stands for the end of a part in the vocabulary.
END = "</w>"
#: A byte that ends a part is a symbol of its own, ``LAST`` above the byte.
LAST = 256
SYMBOLS = 2 * LAST
#: Words whose counts a task remembers.
REMEMBERED = 150_000


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """Trie of ``tokens`` (sequences of symbols) with failure links.

    Every symbol that words contain has to be a token of its own.
    """

    def __init__(self, tokens: list[tuple[int, ...]]):
        children: list[dict[int, int]] = [{}]
        complete = [False]
        for token in tokens:
            node = 0
            for symbol in token:
                node = children[node].setdefault(symbol, len(children))
                if node == len(children):
                    children.append({})
                    complete.append(False)
            complete[node] = True
        # By breadth: where a node fails to, and the tokens given out on the way.
        fails, out, queue = [0] * len(children), [0] * len(children), [0]
        for node in queue:
            for symbol, child in children[node].items():
                queue.append(child)
                if complete[child]:
                    out[child] = 1
                    continue
                at, n = fails[node], out[node]
                while symbol not in children[at]:
                    n += out[at]
                    at = fails[at]
                fails[child], out[child] = children[at][symbol], n
        self.fails, self.out = np.array(fails), np.array(out)
        self.rest = np.zeros(len(children), np.int64)  # tokens from a node to the end of the word
        for node in queue[1:]:
            self.rest[node] = out[node] + self.rest[fails[node]]
        edges = sorted((node * SYMBOLS + symbol, child) for node, own in enumerate(children) for symbol, child in own.items())
        self.edges, self.to = np.array(edges, np.int64).reshape(-1, 2).T.copy()

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word. All words advance together, one byte at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        ends = np.cumsum(sizes)[order]
        starts, sizes = ends - sizes[order], sizes[order]
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        symbols[ends[sizes > 0] - 1] += LAST
        state, found = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for i in range(int(sizes.max(initial=0))):
            open_ = np.arange(np.searchsorted(-sizes, -i, side="left"))  # words longer than i
            symbol = symbols[starts[open_] + i]
            while len(open_):
                key = state[open_] * SYMBOLS + symbol
                edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                hit = self.edges[edge] == key
                state[open_[hit]] = self.to[edge[hit]]
                open_, symbol = open_[~hit], symbol[~hit]
                found[open_] += self.out[state[open_]]
                state[open_] = self.fails[state[open_]]
        counts = np.empty(len(words), np.int64)
        counts[order] = found + self.rest[state]
        return counts


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """The tokens of a byte-level vocabulary file that marks ends of words."""
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    tokens = []
    for token in vocabulary:
        own = [letters.get(c) for c in token.removesuffix(END)]
        if own and None not in own:
            tokens.append((*own[:-1], own[-1] + LAST * token.endswith(END)))
    return tokens


class WordCounts:
    """Token counts of texts, from those of what stands between spaces."""

    def __init__(self, path: str):
        self.automaton = Automaton(read_vocabulary(path))
        self.known: dict[str, int] = {}

    def of(self, texts: list[str]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        split = [t.split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for own in split for w in own}.difference(self.known))
        parts = [[p.encode() for p in PARTS.findall(w.lower())] for w in new]
        counts = np.concatenate(([0], np.cumsum(self.automaton.count([p for own in parts for p in own]))))
        ends = np.cumsum([0] + [len(own) for own in parts])
        self.known.update(zip(new, (counts[ends[1:]] - counts[ends[:-1]]).tolist(), strict=True))
        return [(len(own), sum(map(self.known.__getitem__, own))) for own in split]


@lru_cache(maxsize=1)
def word_counts(path: str) -> WordCounts:
    """One for each worker process, which keeps what it has learnt between tasks."""
    return WordCounts(path)


COUNTS = pa.struct([("n_words", pa.int64()), ("n_tokens", pa.int64())])


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with ``n_words``, what stands between white space, and
    ``n_tokens``, the word pieces of the whole text under the vocabulary file
    ``vocabulary``, which every executor can read.

    Texts are lower-cased and cut into letters, digits and other signs; each
    part gives the longest pieces that fit, from left to right. A null text
    has none. Columns of those names are replaced.
    """

    def work(text: pa.Array) -> pa.Array:
        found, own = [], [t or "" for t in text.to_pylist()]
        for i in range(0, len(own), AT_ONCE):
            found += word_counts(vocabulary).of(own[i : i + AT_ONCE])
        return pa.array([{"n_words": w, "n_tokens": t} for w, t in found], COUNTS)

    counted = packed(documents).select("all", F.arrow_udf(work, "n_words long, n_tokens long")("all.text").alias("found"))
    return unpacked(counted, documents, {f.name: F.col(f"found.{f.name}") for f in COUNTS})
