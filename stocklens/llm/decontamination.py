"""Finding passages of benchmark items in documents.

A set join with prefix filtering. Every run of item words is a set of tokens
that a document must hold in full, so its rarest word is a prefix that no
match can lack. Only document words that are such a prefix are joined with
the runs; the place of the word in the run and the length of the document rule
out most candidates, and the words around it are then compared one by one.
All of it is DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import narrowed, packed, row_hash, same_row, stored, unpacked

#: What stands between words: ASCII other than digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a column, A-Z lower-cased; null has none."""
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BREAKS), "")


def document_words(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row"), words_of("text").alias("words"))


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(window, items): each different run of ``length`` item words, and the
    ids of the items it occurs in. A shorter item is one run."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    windows = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
    return windows.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))


def with_prefix(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """``windows`` with their rarest ``word`` in ``documents`` (of equals the
    first in order) and its place ``ahead`` in the window."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    # Outer, or Spark would split every text once more to test for emptiness.
    words = document_words(documents).select(F.explode_outer("words").alias("word"))
    counts = narrowed(words, vocabulary, "word")[0].groupBy("word").agg(F.count("*").alias("n"))
    ranked = windows.select("window", "items", F.posexplode("window").alias("ahead", "word")).join(counts, "word", "left")
    first = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("word"), F.col("ahead"))).alias("rarest")
    return ranked.groupBy("window").agg(first, F.first("items").alias("items")).select("window", "items", "rarest.*")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(doc_id, row, n_words, n_hit, items) of each row of ``documents``.

    Words are ASCII digits and letters, A-Z lower-cased, and all characters
    beyond ASCII. A run of ``length`` words of a ``benchmark`` text (a shorter
    text is one run) that stands in a document hits its words there. ``n_hit``
    counts words hit, ``items`` has the ids, as strings in order, of the items
    with such a run. Items without a word hit nothing; null ids are left out
    of ``items``. A null text has no words. Equal rows are returned once each.
    """
    windows = stored(with_prefix(stored(item_windows(benchmark, length), "windows"), documents), "prefixed-windows")
    every = document_words(documents)
    placed = every.select("doc_id", "row", "words", F.posexplode_outer("words").alias("at", "word"))
    # The words around a prefix that any run with it could cover.
    first = F.greatest(F.col("at") - length + 1, F.lit(0))
    near = narrowed(placed, windows, "word")[0].select(
        "doc_id", "row", "word", "at", first.alias("first"), F.slice("words", first + 1, 2 * length - 1).alias("near")
    )
    start = F.col("at") - F.col("ahead")
    found = (
        near.join(windows, "word")
        .where((start >= F.col("first")) & (start + F.size("window") <= F.col("first") + F.size("near")))
        .where(F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("window")) == F.col("window"))
        .select("doc_id", "row", F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("part"), "items")
    )
    found = stored(found, "hits")
    parts = found.groupBy("doc_id", "row").agg(F.array_sort(F.collect_set("part")).alias("parts"))
    # Words under overlapping runs count once: each run adds what lies beyond the last end.
    covered = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + F.greatest(p["end"] - F.greatest(p["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], p["end"]).alias("end")),
    )
    names = found.select("doc_id", "row", F.explode("items").alias("item")).distinct().groupBy("doc_id", "row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    parts = parts.select("doc_id", "row", covered["n"].cast("long").alias("n_hit"))
    hits = parts.join(names, same_row(parts, names), "left").select(parts["doc_id"], parts["row"], "n_hit", "items")
    sizes = every.select("doc_id", "row", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return sizes.join(hits, same_row(sizes, hits), "left").select(
        sizes["doc_id"], sizes["row"], "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` without those that hold a run of a benchmark text."""
    hit = stored(benchmark_hits(documents, benchmark, length).where("n_hit > 0").select("doc_id", "row").distinct(), "contaminated")
    wide = packed(documents).select("all", F.col("all.doc_id").cast("long").alias("doc_id"), row_hash("all.doc_id", "all.text").alias("row"))
    near, clear = narrowed(wide, hit, "doc_id")
    kept = near.join(hit, same_row(near, hit), "left_anti").select("all").unionByName(clear.select("all"))
    return unpacked(kept, documents, {})
