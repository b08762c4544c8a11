"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks of bits. Two that differ in at most
``distance`` bits agree on all blocks but ``distance``, so a join on every
choice of the other blocks finds all close pairs; their Hamming distance is
then verified. Only different fingerprints are compared: exact copies, and
other documents with the same one, are a group beforehand.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.components import components
from stocklens.llm.corpus import ddl, packed, per_batch, row_hash, same_row, stored, text_rows, texts, unpacked

SEED = 42
BITS = 64
#: Fingerprints that agree on the same blocks and are compared pair by pair.
#: Those of fuller buckets are linked through the values between them instead.
CROWD = 50


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the runs of ``words`` words in ``text``, A-Z lower-cased: a
    bit is set if it is set in over half of the runs' XXH64 hashes. A shorter
    text is one run; without a word it is zero."""
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(parts))
    runs = [line[a:b] for a, b in zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(runs))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("row", pa.int32()), ("fingerprint", pa.int64())])


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, row, fingerprint) of each document row."""

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "row": batch["row"], "fingerprint": [fingerprint(t, words) for t in texts(batch["text"])]}

    return text_rows(documents).mapInArrow(per_batch(work, FINGERPRINTS), ddl(FINGERPRINTS))


def differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def block_masks(n: int, distance: int) -> list[int]:
    """Masks of the bits on which to join ``n`` fingerprints, as signed longs.

    More blocks give longer keys but more of them; the fewest blocks are taken
    at which unrelated fingerprints seldom meet.
    """
    blocks = distance + 1
    while BITS * (blocks - distance) / blocks < log2(max(n, 2)) + 1 and comb(blocks + 1, distance) <= 500:
        blocks += 1
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(bits, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def between(distance: int):
    """For ``mapInArrow``: all values within half of ``distance`` bits, rounded
    up, of each fingerprint, each with the fingerprint it came from."""
    flips = [0]
    for n in range(1, (distance + 1) // 2 + 1):
        flips += [sum(1 << b for b in chosen) for chosen in combinations(range(BITS), n)]
    flips = np.array(flips, np.uint64).view(np.int64)

    def work(batch: pa.RecordBatch) -> dict:
        own = np.asarray(batch["fingerprint"])
        value = (own[:, None] ^ flips).ravel()
        return {"value": value, "fingerprint": np.repeat(own, len(flips))}

    return work


VALUES = pa.schema([("value", pa.int64()), ("fingerprint", pa.int64())])


def close_links(different: DataFrame, distance: int, crowd: int) -> DataFrame:
    """Links (a, b) that connect all of ``different`` (fingerprint) within
    ``distance`` bits of each other, directly or through others.

    In crowded buckets not every pair becomes a link. There, two fingerprints
    within ``distance`` bits have a value between them that is within half of
    it of both, rounded down for one and up for the other. All those around a
    value are linked to the least of the nearer ones, so no link is too long.
    """
    masks = block_masks(different.count(), distance)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]))
    keyed = different.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("i", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["i", "bits"]), "blocks")
    few = shared.where(F.col("n") <= crowd)
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.select("i", "bits", F.col("fingerprint").alias("b")), ["i", "bits"]).where("a > b")
    links = pairs.where(differing("a", "b") <= distance).select("a", "b")
    many = shared.where(F.col("n") > crowd).select("fingerprint").distinct()
    if many.isEmpty():
        return links
    around = many.repartition("fingerprint").mapInArrow(per_batch(between(distance), VALUES), ddl(VALUES))
    # No more fingerprints lie around a value than values around a fingerprint.
    nearer = F.when(differing("value", "fingerprint") <= distance // 2, F.col("fingerprint"))
    least = F.min(nearer).over(Window.partitionBy("value"))
    met = around.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a != b")
    return links.unionByName(met.distinct())


def near_duplicate_groups(documents: DataFrame, words: int = 4, distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """(doc_id, row, fingerprint, root, component_id) of each row of ``documents``.

    Documents are linked if their fingerprints over runs of ``words`` words
    differ in at most ``distance`` bits; ``component_id`` is the least doc_id
    that can be reached over links, ``root`` the least fingerprint. Null and empty texts have fingerprint zero
    and are linked like any other. Null ids are never the least unless a
    group has no other. ``crowd`` bounds work, not results.
    """
    marked = stored(fingerprints(documents, words), "fingerprints")
    different = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "different-fingerprints")
    roots = components(close_links(different.select("fingerprint"), distance, crowd))
    rooted = different.join(roots, different["fingerprint"] == roots["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    group = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(rooted.join(group, "root").select("fingerprint", "root", "component_id"), "groups")
    return marked.join(named, "fingerprint").select("doc_id", "row", "fingerprint", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` with one row of each group of ``near_duplicate_groups``:
    that of the least doc_id, and of rows that share it any one of the least
    text hash. A row without an id stays only if no row of its group has one.
    """
    groups = stored(near_duplicate_groups(documents, words, distance), "grouped")
    stay = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    stay = stay.select("first.doc_id", "first.row")
    again = groups.groupBy("doc_id", "row").agg(F.count("*").alias("n"))
    stay = stored(stay.join(again, same_row(stay, again)).select(stay["doc_id"], stay["row"], "n"), "staying")
    wide = packed(documents).select("all", F.col("all.doc_id").cast("long").alias("doc_id"), row_hash("all.doc_id", "all.text").alias("row"))
    kept = wide.join(stay, same_row(wide, stay)).select("all", wide["doc_id"], wide["row"], "n")
    one = kept.where("n = 1").unionByName(kept.where("n > 1").dropDuplicates(["doc_id", "row"]))
    return unpacked(one, documents, {})
