"""Stretches of a text in which the same words come again and again.

A run is a stretch of words with a smallest period q (words q apart are
equal) that no neighbouring word extends. Runs are found with an enhanced
suffix array, the sorted suffixes with their common prefixes:

1. Only words in short sequences that a document holds twice can lie in a run.
   The suffixes of those stretches are sorted by prefix doubling.
2. Suffixes with a common prefix of d words form an interval. The square of
   some d words twice over stands at i if i and i + d are in the interval of
   depth d and go on differently. It is enough to try i + d and i - d for the
   suffixes outside the largest part of each interval, so a suffix is tried at
   most log2(n) times.
3. Such a square is the last of its run. Rotating it to the left as far as
   words stay equal gives the start of the run; squares of the same stretch
   are one run, with the smallest of their periods.

A task works on some documents at a time. Words are told apart by their
document and a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import packed, texts, unpacked
from stocklens.llm.substring_dedup import without_words
from stocklens.llm.windows import BASE, Rolling, mixed, word_units

#: Bytes of text whose suffixes are sorted together. A longer text is sorted alone.
TOGETHER = 1 << 21

RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = f"text binary, n_words long, runs {RUNS}"
FOUND_TYPE = pa.struct([("text", pa.binary()), ("n_words", pa.int64()), ("runs", RUN_TYPE)])


def repeated_length(least: int, times: int) -> int:
    """The longest sequence of which this is sure: wherever it starts in a run
    of at least ``least`` words and ``times`` periods, it starts there twice."""
    return max(1, min(max(least, times * q) - 2 * q + 1 for q in range(1, least + 2)))


def repeated_stretches(units: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 of the longest stretches that sequences of ``length``
    units cover which occur more than once."""
    if len(units) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = Rolling(units).all(length)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(units) + 1, np.int64)
    edges[:-length][again] += 1
    edges[length:][again] -= 1
    covered = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    return np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)


def sorted_suffixes(units: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and for each k the rank of the first 2**k
    units from every place. No two suffixes may be equal."""
    n = len(units)
    ranks = [np.unique(units, return_inverse=True)[1].astype(np.int32)]
    while True:
        ahead = 1 << (len(ranks) - 1)
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[: n - ahead] += ranks[-1][ahead:] + 1
        order = np.argsort(key)
        key = key[order]
        rank = np.zeros(n, np.int32)
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1])
        ranks.append(rank)
        if rank[order[-1]] == n - 1:
            return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many units each suffix shares with the one before it in ``order``."""
    left, right = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 2, -1, -1):
        same = (ranks[k][left] == ranks[k][right]).astype(np.int64) << k
        left += same
        right += same
    return left - order[:-1]


class Intervals:
    """The intervals of suffixes with a common prefix, as a tree.

    Nodes 0 to n - 1 are the suffixes in order, the others intervals, with
    their ``depth`` (length of the common prefix), ``first`` and ``last``
    suffix, and ``above``, the next larger interval. The root is above itself.
    """

    def __init__(self, shared: np.ndarray):
        n = self.n = len(shared) + 1
        leaf_above, above, depth, first, last = [], [0], [0], [0], [n - 1]
        open_ones = [0]

        def begin(d: int, start: int) -> int:
            above.append(open_ones[-1])
            depth.append(d)
            first.append(start)
            last.append(n - 1)
            open_ones.append(len(depth) - 1)
            return open_ones[-1]

        top = 0
        for i, d in enumerate(shared.tolist()):
            if d > depth[top]:
                top = begin(d, i)
                leaf_above.append(top)
                continue
            leaf_above.append(top)
            while depth[top] > d:
                closed = open_ones.pop()
                last[closed] = i
                top = open_ones[-1]
                if depth[top] < d:
                    above[closed] = top = begin(d, first[closed])
        leaf_above.append(top)
        self.depth = np.append(np.zeros(n, np.int64), depth)
        self.first = np.append(np.arange(n), first)
        self.last = np.append(np.arange(n), last)
        self.above = np.append(leaf_above, above) + n

    def tops(self) -> np.ndarray:
        """For each node the node reached by going up as long as it is the
        largest part of the interval above it."""
        size = self.last - self.first
        nodes = np.delete(np.arange(len(size)), self.n)
        by_size = nodes[np.lexsort((size[nodes], self.above[nodes]))]
        largest = by_size[np.append(self.above[by_size[1:]] != self.above[by_size[:-1]], True)]
        top = np.arange(len(size))
        top[largest] = self.above[largest]
        while True:
            further = top[top]
            if np.array_equal(further, top):
                return top
            top = further


def last_squares(units: np.ndarray, order: np.ndarray, tree: Intervals) -> tuple[np.ndarray, np.ndarray]:
    """Place and period of each square that the next unit doesn't continue,
    among those with a third copy of the same units before them."""
    n = len(units)
    place = np.zeros(n, np.int64)
    place[order] = np.arange(n)
    tops, root = tree.tops(), n
    found = []
    suffix, node = order, tops[:n]
    while True:
        node = tree.above[node]
        go = tree.depth[node] > 0
        suffix, node = suffix[go], node[go]
        if not len(suffix):
            break
        depth, first, last = tree.depth[node], tree.first[node], tree.last[node]
        inside = lambda i: (i >= 0) & (i < n) & (place[np.clip(i, 0, n - 1)] >= first) & (place[np.clip(i, 0, n - 1)] <= last)
        for at in (suffix, suffix - depth):
            good = inside(at) & inside(at + depth) & inside(at - depth)
            i, d = at[good], depth[good]
            ends = units[i + d] != units[i + 2 * d]
            found.append((i[ends], d[ends]))
        node = tops[node]
        go = node != root
        suffix, node = suffix[go], node[go]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = (np.concatenate(x) for x in zip(*found, strict=True))
    return at, period


def runs(units: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs of at least ``least`` units and
    ``times`` periods, by start and period. ``times`` is at least 3."""
    none = np.zeros((3, 0), np.int64)
    starts, ends = repeated_stretches(units, repeated_length(least, times))
    long = ends - starts >= least
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return tuple(none)
    # The stretches one after the other, each followed by a unit of its own.
    shift = np.repeat(starts - np.append(0, np.cumsum(sizes + 1)[:-1]), sizes + 1)
    where = np.arange(len(shift)) + shift
    closing = np.cumsum(sizes + 1) - 1
    taken = np.unique(units[np.minimum(where, len(units) - 1)], return_inverse=True)[1].astype(np.int64)
    taken[closing] = len(taken) + np.arange(len(closing))
    order, ranks = sorted_suffixes(taken)
    at, period = last_squares(taken, order, Intervals(common_prefixes(order, ranks)))
    start = at.copy()
    for k in range(len(ranks) - 2, -1, -1):
        further = np.maximum(start - (1 << k), 0)
        same = (start >= 1 << k) & (ranks[k][further] == ranks[k][further + period])
        start -= same.astype(np.int64) << k
    end = at + 2 * period
    good = end - start >= np.maximum(least, times * period)
    start, end, period = start[good], end[good], period[good]
    by_stretch = np.lexsort((period, end, start))
    start, end, period = start[by_stretch], end[by_stretch], period[by_stretch]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    by_start = np.lexsort((period, start))
    return where[start][by_start], (end - start)[by_start], period[by_start]


def together(documents: list[bytes]) -> Iterator[list[bytes]]:
    """``documents`` in groups of about ``TOGETHER`` bytes."""
    group, size = [], 0
    for text in documents:
        if group and size + len(text) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def document_runs(documents: list[bytes], least: int, times: int) -> Iterator[tuple[int, list[dict]]]:
    """For each text its number of words and its runs."""
    for group in together(documents):
        words = [word_units(t) for t in group]
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        # Words of different documents are different units: no run crosses from one to the next.
        own = mixed(np.arange(1, len(group) + 1, dtype=np.uint64) * np.uint64(BASE))
        start, length, period = runs(mixed(np.concatenate(words) ^ np.repeat(own, sizes)), least, times)
        document = np.searchsorted(ends, start, side="right")
        found: list[list[dict]] = [[] for _ in group]
        for d, s, n, q in zip(document.tolist(), (start - (ends - sizes)[document]).tolist(), length.tolist(), period.tolist(), strict=True):
            found[d].append({"start": s, "length": n, "period": q})
        yield from zip(sizes.tolist(), found, strict=True)


def collapse_runs(documents: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``documents`` with every run of words cut down to its first period.

    Words are what stands between ASCII white space. A run has at least
    ``least`` words and ``times`` (3 or more) periods. A word goes if any run
    holds it after the run's first period; white space between kept words
    stays. All columns are kept, ``text`` is replaced, and ``n_words`` (of the
    input) and ``runs`` (start, length and period, by start and period) take
    the place of any columns of those names. A null text has no words and
    stays null; rows that share an id are judged one by one.
    """
    if times < 3:
        raise ValueError("times must be at least 3")

    def work(text: pa.Array) -> pa.Array:
        found = list(document_runs(texts(text), least, times))
        parts = [[{"start": r["start"] + r["period"], "end": r["start"] + r["length"]} for r in own] for _, own in found]
        kept = without_words(text, pa.array(parts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
        return pa.StructArray.from_arrays([kept.field("text"), pa.array([n for n, _ in found], pa.int64()), pa.array([own for _, own in found], RUN_TYPE)], fields=list(FOUND_TYPE))

    judged = packed(documents).select("all", F.arrow_udf(work, FOUND)("all.text").alias("found"))
    text = F.when(F.col("all.text").isNotNull(), F.col("found.text").cast("string"))
    return unpacked(judged, documents, {"text": text, "n_words": F.col("found.n_words"), "runs": F.col("found.runs")})
