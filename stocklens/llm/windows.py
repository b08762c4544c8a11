"""Finding passages that occur more than once in a corpus.

A window is ``length`` consecutive units (words or bytes) of one document.
Hashing and shuffling every window would move many times the corpus, so
windows are first grouped into spans:

1. Every window picks an anchor, the short core inside it with the least
   hash. The choice depends on the window's content alone, so equal windows
   pick equal cores. Consecutive windows that pick the same anchor form a span.
2. A window can only repeat if its core does. Spans whose core occurs once
   leave here, which is most text.
3. Copies of a whole span repeat together, so they are settled as one.
4. Where different spans share a core, the copies part ways somewhere near
   it. Only one copy of each such span is looked at window by window.

The result is the same as comparing all windows, with work and shuffles in
proportion to the text, whatever the size of a group of copies. Equality is
judged by two 64-bit hashes, of the core and of the whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import ddl, narrowed, per_batch, same_row, stored, text_rows, texts

BASE = 0x9E3779B97F4A7C13
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_units(text: bytes) -> np.ndarray:
    """One 64-bit value for each byte."""
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def word_units(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word (bytes.split parts at ASCII white space)."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Rolling:
    """Hashes of any stretch of a sequence of units, from prefix sums."""

    def __init__(self, units: np.ndarray):
        up, self.down = powers(len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * up[:-1], dtype=np.uint64, out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Of every stretch of ``length`` units."""
        ends = self.sums[length:]
        return mixed((ends - self.sums[: len(ends)]) * self.down[: len(ends)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if span < width else x


def spans(units: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """The spans of one document: first window, number of windows, distance of
    the core from the first window, hash of the core, and hash of all units
    that the span's windows cover."""
    if len(units) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    rolling = Rolling(units)
    cores = rolling.all(core)
    # Upper half: hash. Lower half: position, so that the first of equal cores wins.
    ranked = (cores & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(cores), dtype=np.uint64)
    anchor = sliding_least(ranked, length - core + 1) & np.uint64(0xFFFFFFFF)
    starts = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
    ends = np.append(starts[1:], len(anchor))
    at = anchor[starts].astype(np.int64)
    return starts, ends - starts, at - starts, cores[at], rolling.of(starts, ends + length - 1)


SPAN_SCHEMA = pa.schema([("doc_id", pa.int64()), ("row", pa.int32()), ("start", pa.int32()), ("windows", pa.int32()), ("ahead", pa.int32()), ("core", pa.int64()), ("span", pa.int64())])
WINDOW_SCHEMA = pa.schema([("doc_id", pa.int64()), ("row", pa.int32()), ("start", pa.int32()), ("copies", pa.int64()), ("core", pa.int64()), ("window", pa.int64())])


def _span_columns(units: Callable[[bytes], np.ndarray], length: int, core: int) -> Callable[[pa.RecordBatch], dict]:
    def work(batch: pa.RecordBatch) -> dict:
        found = [spans(units(t), length, core) for t in texts(batch["text"])]
        sizes = np.array([len(f[0]) for f in found])
        start, windows, ahead, cores, whole = (np.concatenate(x) for x in zip(*found, strict=True))
        at = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
        return {
            "doc_id": batch["doc_id"].take(at), "row": batch["row"].take(at), "start": start.astype(np.int32), "windows": windows.astype(np.int32),
            "ahead": ahead.astype(np.int32), "core": cores.view(np.int64), "span": whole.view(np.int64),
        }

    return work


def _window_columns(units: Callable[[bytes], np.ndarray], length: int) -> Callable[[pa.RecordBatch], dict]:
    def work(batch: pa.RecordBatch) -> dict:
        columns: list[tuple] = []
        for i, (text, own) in enumerate(zip(texts(batch["text"]), batch["spans"].to_pylist(), strict=True)):
            every = Rolling(units(text)).all(length)
            for s in own:
                starts = np.arange(s["start"], s["start"] + s["windows"])
                columns.append((np.full(len(starts), i), starts, every[starts], np.full(len(starts), s["copies"]), np.full(len(starts), s["core"])))
        at, starts, hashes, copies, cores = (np.concatenate(x) for x in zip(*columns, strict=True))
        at = pa.array(at)
        return {
            "doc_id": batch["doc_id"].take(at), "row": batch["row"].take(at), "start": starts.astype(np.int32),
            "copies": copies, "core": cores, "window": hashes.view(np.int64),
        }

    return work


def repeated_spans(documents: DataFrame, units: Callable[[bytes], np.ndarray], length: int, core: int) -> tuple[DataFrame, DataFrame]:
    """Steps 1 to 3 over ``documents``, for windows of ``length`` units and
    cores of ``core`` units.

    Returns all spans whose core occurs more than once, and the different
    spans among them with their number of ``copies`` and their ``first`` copy
    (least doc_id, then least start).
    """
    found = stored(text_rows(documents).mapInArrow(per_batch(_span_columns(units, length, core), SPAN_SCHEMA), ddl(SPAN_SCHEMA)), "spans")
    # Stored, so that the join can split a core that holds a large share of all spans.
    cores = stored(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "cores")
    found = stored(found.join(cores, "core"), "repeated-spans")
    place = F.struct("doc_id", "start", "row", "windows", "ahead")
    return found, stored(found.groupBy("core", "span").agg(F.count("*").alias("copies"), F.min(place).alias("first")), "distinct-spans")


def copied_parts(found: DataFrame, different: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(doc_id, row, start, end) of every span that is repeated as a whole;
    with ``keep_first``, without its first copy."""
    later = F.struct(F.col("doc_id"), F.col("start")) > F.struct("first.doc_id", "first.start")
    return (
        found.join(different.where("copies > 1").select("core", "span", "first"), ["core", "span"])
        .where(later if keep_first else F.lit(True))
        .select("doc_id", "row", "start", (F.col("start") + F.col("windows") + F.lit(length - 1)).alias("end"))
    )


def parting_spans(different: DataFrame) -> DataFrame:
    """One copy of each span that shares its core with a different one, and
    ``n``, the number of different spans at that core."""
    shared = different.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    return different.join(shared, "core").select("core", "copies", "n", "first.*")


def with_texts(documents: DataFrame, parting: DataFrame) -> DataFrame:
    """(doc_id, row, text, spans): the texts that ``parting`` spans lie in."""
    own = F.collect_list(F.struct("start", "windows", "ahead", "copies", "core")).alias("spans")
    wanted = stored(parting.groupBy("doc_id", "row").agg(own), "parting-spans")
    # Equal rows are the same text: one is enough.
    near, _ = narrowed(text_rows(documents), wanted, "doc_id")
    found = near.join(wanted, same_row(near, wanted)).select(near["doc_id"], near["row"], near["text"], "spans")
    return found.groupBy("doc_id", "row").agg(F.first("text").alias("text"), F.first("spans").alias("spans"))


def repeated_windows(documents: DataFrame, parting: DataFrame, units: Callable[[bytes], np.ndarray], length: int, keep_first: bool) -> DataFrame:
    """(doc_id, row, start, end) of the single windows in ``parting`` spans
    that occur more than once; with ``keep_first``, without the first."""
    single = stored(with_texts(documents, parting).mapInArrow(per_batch(_window_columns(units, length), WINDOW_SCHEMA), ddl(WINDOW_SCHEMA)), "windows")
    again = stored(single.groupBy("core", "window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-windows")
    return (
        single.join(again, ["core", "window"])
        .where(F.struct(F.col("doc_id"), F.col("start")) > F.col("first") if keep_first else F.col("copies") == 1)
        .select("doc_id", "row", "start", (F.col("start") + F.lit(length)).alias("end"))
    )


def gathered(parts: DataFrame) -> DataFrame:
    """(doc_id, row, start, end) as one row per document row: ``parts`` is an
    array of (start, end) in units, which may touch or overlap."""
    return parts.groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "end")).alias("parts"))
