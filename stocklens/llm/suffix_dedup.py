"""Removing byte strings that occur more than once in the corpus.

A sparse suffix array decides it. Spans of text that are copied as a whole are
settled first (see ``windows``); what is left are places where copies part
ways. Each such place gives two suffixes: the text from its anchor on, and
the text before its anchor, read backwards. Both are sorted over all places:

1. Every task sorts its suffixes into runs, one for each bucket of anchors,
   and front-codes them: a suffix is stored as the length of the prefix it
   shares with the one before it, and the rest.
2. The runs of a bucket meet in one task, where a loser tree merges them. It
   carries the shared lengths along, so that known prefixes are never compared
   again, and yields them for the merged order as well.
3. Two places hold the same string at the same distance from the anchor if
   they agree far enough both forwards and backwards, which the shared lengths
   of the two orders tell without another look at the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import cut_documents, joined, keeps, per_batch, texts
from stocklens.llm.windows import byte_units, copied_parts, gathered, parting_spans, repeated_spans, repeated_windows, with_texts

#: Bytes in the core that anchors a string.
CORE = 32
#: Places that a bucket of anchors holds on average.
BUCKET = 5_000
#: Different places around one anchor that one task merges. Those of an anchor
#: with more are compared string by string instead, spread over all tasks.
MOST = 200_000


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, which agree up to ``known``."""
    least, most = known, min(len(a), len(b))
    step = 16
    while least < most and a[least : least + step] == b[least : least + step]:
        least, step = min(least + step, most), step * 2
    most = min(most, least + step)
    while least < most:
        half = (least + most + 1) // 2
        if a[least:half] == b[least:half]:
            least = half
        else:
            most = half - 1
    return least


def front_coded(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as shared prefix lengths and what follows them."""
    shared, rest, last = [], [], b""
    for s in ordered:
        n = shared_prefix(last, s)
        shared.append(n)
        rest.append(s[n:])
        last = s
    return shared, rest


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs with a loser tree: (run, number in the run,
    length of the prefix shared with the string before it), in order."""
    width = 1
    while width < len(runs):
        width *= 2
    at = [0] * width
    # The next string of each run, and what it shares with the last one put out.
    heads = [run[1][0] if run[1] else None for run in runs] + [None] * (width - len(runs))
    shared = [0] * width

    def wins(a: int, b: int) -> bool:
        """Whether the next string of run ``a`` comes before that of ``b``. The
        one that shares less with the last output loses without a comparison.
        What the loser shares with the winner is noted for the next round."""
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        n = shared_prefix(heads[a], heads[b], shared[a])
        first = heads[a][n:] <= heads[b][n:]
        shared[b if first else a] = n
        return first

    losers = [0] * width
    best = list(range(width))
    while len(best) > 1:
        winners = []
        for i in range(0, len(best), 2):
            a, b = best[i], best[i + 1]
            a, b = (a, b) if wins(a, b) else (b, a)
            losers[(len(best) + i) // 2] = b
            winners.append(a)
        best = winners
    top = best[0]
    while heads[top] is not None:
        yield top, at[top], shared[top]
        at[top] += 1
        lengths, rest = runs[top]
        if at[top] < len(rest):
            shared[top] = lengths[at[top]]
            heads[top] = heads[top][: shared[top]] + rest[at[top]]
        else:
            heads[top] = None
        node = (width + top) // 2
        while node:
            if not wins(top, losers[node]):
                top, losers[node] = losers[node], top
            node //= 2


#: A sorted run of one bucket: its places in forward order, and both orders
#: front-coded. ``turned`` has the number of each place in backward order.
RUN = "bucket long, doc_id array<long>, row array<int>, start array<int>, windows array<int>, ahead array<int>, shared array<int>, rest array<binary>, turned array<int>, back_shared array<int>, back_rest array<binary>"
RUN_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("doc_id", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int32())) for name in ("row", "start", "windows", "ahead", "shared")]
    + [("rest", pa.list_(pa.binary())), ("turned", pa.list_(pa.int32())), ("back_shared", pa.list_(pa.int32())), ("back_rest", pa.list_(pa.binary()))]
)
#: Bytes that lead every suffix: the anchor's hash, so that only places with the same one share more.
LEAD = 8


def sorted_runs(length: int, core: int, buckets: int):
    """For each batch of (doc_id, row, text, spans), a run for each bucket."""

    def work(batch: pa.RecordBatch) -> dict:
        buckets_of: dict[int, list[tuple]] = {}
        for doc_id, row, text, own in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), texts(batch["text"]), batch["spans"].to_pylist(), strict=True):
            for s in own:
                anchor, lead = s["start"] + s["ahead"], s["core"].to_bytes(LEAD, "big", signed=True)
                before = text[max(0, anchor + core - length) : anchor][::-1]
                buckets_of.setdefault(s["core"] % buckets, []).append((lead + text[anchor : anchor + length], lead + before, doc_id, row, s["start"], s["windows"], s["ahead"]))
        out: dict[str, list] = {name: [] for name in RUN_SCHEMA.names}
        for bucket, places in buckets_of.items():
            places.sort(key=lambda x: x[0])
            turned = sorted(range(len(places)), key=lambda i: places[i][1])
            after, _, *columns = zip(*places, strict=True)
            values = [bucket, *columns, *front_coded(after), turned, *front_coded([places[i][1] for i in turned])]
            for name, value in zip(RUN_SCHEMA.names, values, strict=True):
                out[name].append(value)
        return out

    return work


def classes(order: np.ndarray, agree: np.ndarray, least: int) -> np.ndarray:
    """A number for each place, equal where sorted suffixes agree on ``least`` bytes."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(agree < least)
    return out


PART = "doc_id long, row int, start int, end int"
PART_SCHEMA = pa.schema([("doc_id", pa.int64()), ("row", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def repeated_strings(length: int, core: int):
    """For all runs of one bucket: the parts of its places that are covered by
    strings of ``length`` bytes found at another place too."""

    def work(table: pa.Table) -> pa.Table:
        runs = {name: table[name].to_pylist() for name in RUN_SCHEMA.names}
        doc_id = [x for run in runs["doc_id"] for x in run]
        row, start, windows, ahead = (np.array([x for run in runs[name] for x in run], np.int64) for name in ("row", "start", "windows", "ahead"))
        offset = np.cumsum([0] + [len(run) for run in runs["row"]])
        on = [(offset[r] + i, n) for r, i, n in merged(list(zip(runs["shared"], runs["rest"], strict=True)))]
        back = [(offset[r] + runs["turned"][r][i], n) for r, i, n in merged(list(zip(runs["back_shared"], runs["back_rest"], strict=True)))]
        (on, agree_on), (back, agree_back) = np.array(on, np.int64).T, np.array(back, np.int64).T
        again = np.zeros((len(row), length - core + 3), bool)
        for before in range(length - core + 1):
            # Strings that start ``before`` bytes ahead of their anchor.
            has = np.flatnonzero((ahead >= before) & (ahead - before < windows))
            both = classes(on, agree_on - LEAD, length - before)[has] * len(row) + classes(back, agree_back - LEAD, before)[has]
            _, at, n = np.unique(both, return_inverse=True, return_counts=True)
            again[has, before + 1] = n[at] > 1
        # Neighbouring strings make one part.
        edges = np.diff(again.astype(np.int8), axis=1)
        (place, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        first = start[place] + ahead[place]
        return pa.Table.from_pydict({"doc_id": [doc_id[i] for i in place], "row": row[place], "start": first - far + 1, "end": first - near + length}, schema=PART_SCHEMA)

    return work


def parted_strings(documents: DataFrame, parting: DataFrame, length: int, core: int) -> DataFrame:
    """(doc_id, row, start, end) of repeated strings in ``parting`` spans, by
    merging sorted suffixes."""
    buckets = max(1, parting.count() // BUCKET)
    runs = with_texts(documents, parting).mapInArrow(per_batch(sorted_runs(length, core, buckets), RUN_SCHEMA), RUN)
    return runs.groupBy("bucket").applyInArrow(repeated_strings(length, core), PART)


def without_bytes(text: pa.Array, parts: pa.Array) -> pa.Array:
    """Each text without the bytes in its parts, which are (start, end)."""
    out = []
    for t, own in zip(texts(text), parts.to_pylist(), strict=True):
        kept, at, runs = [], 0, joined(own or [])
        for start, end in runs:
            kept.append(t[at:start])
            at = end
        kept.append(t[at:])
        left = b"".join(kept)
        out.append({"text": left, "n_units": len(t), "n_removed": len(t) - len(left), "n_spans": len(runs)})
    return keeps(out)


def drop_repeated_strings(documents: DataFrame, length: int = 200, most: int = MOST) -> DataFrame:
    """``documents`` without any byte that lies in a string of ``length``
    bytes which also starts anywhere else, in the same or another document.

    Texts are compared as UTF-8. A cut may fall inside a character, so the
    result is in the binary column ``kept``; ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs removed) are added. Strings are judged on the input, not
    on what is left. A null text counts as empty. Equal rows count as copies
    of each other. All other columns are kept, but for columns of those names.
    ``most`` is the number of different places around one anchor up to which
    they are merged in one task; the result doesn't depend on it.
    """
    core = min(CORE, length)
    found, different = repeated_spans(documents, byte_units, length, core)
    parts = copied_parts(found, different, length, keep_first=False)
    parting = parting_spans(different)
    parts = parts.unionByName(parted_strings(documents, parting.where(F.col("n") <= most), length, core))
    crowded = parting.where(F.col("n") > most)
    if not crowded.isEmpty():
        parts = parts.unionByName(repeated_windows(documents, crowded, byte_units, length, keep_first=False))
    return cut_documents(documents, gathered(parts), without_bytes, "n_bytes", "kept")
