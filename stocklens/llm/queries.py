"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder with ``<table>.parquet`` and
returns identifiers with counts and digests, from which two runs are compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.ordering import SortKey, global_positions
from stocklens.llm.curriculum import mix_sources
from stocklens.llm.decontamination import benchmark_hits
from stocklens.llm.main_text import extract_main_text
from stocklens.llm.packing import pack_documents
from stocklens.llm.periodic_runs import collapse_runs
from stocklens.llm.prefix_trie import prefix_trie
from stocklens.llm.quality import judge_quality
from stocklens.llm.simhash import near_duplicate_groups
from stocklens.llm.substring_dedup import drop_repeated_passages
from stocklens.llm.suffix_dedup import drop_repeated_strings
from stocklens.llm.token_counts import count_tokens
from stocklens.llm.toxicity import toxicity_score, train_toxicity
from stocklens.llm.url_filter import judge_addresses

#: Hosts, each with the start of a path, and what holds for pages there.
ADDRESS_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Weights at the start, in the middle and at the end of training, dealt to the sources in turn: large shares come early, small ones late.
MIX = ((7.5, 5.0, 2.5), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
#: One document in so many is held out of training.
HELD_OUT = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is held out of training; one without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), words=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_addresses(_table(spark, folder, "pages"), ADDRESS_RULES)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition measures of every document, and whether it is kept."""
    judged = judge_quality(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "repetition")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file(), size=4096, end=1).drop("row")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 200 bytes that occur elsewhere too."""
    cut = drop_repeated_strings(_table(spark, folder, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the held-out ones."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_toxicity(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in runs of ten from benchmark items."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), length=10)
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def words_sha256(text: str = "text") -> Column:
    """Digest of a text's words, joined by one space."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.sha2(spaced.cast("binary"), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of 20 words that start earlier too."""
    cut = drop_repeated_passages(_table(spark, folder, "documents"), words=20)
    return cut.select("doc_id", "n_words", "n_removed", words_sha256().alias("kept_sha256"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many there are, the one with
    most periods, and digests of all runs and of the text without them."""
    better = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.reduce("runs", none, lambda best, r: F.when(better(best, r), r).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return (
        collapse_runs(documents, least=24, times=3)
        .select("doc_id", "runs", most.alias("most"), listed.alias("listed"), words_sha256().alias("collapsed_sha256"))
        .select(
            "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"), F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"), "collapsed_sha256",
        )
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file()).select("doc_id", "n_words", "n_tokens")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document training takes, and when, if sources
    are mixed by the weights of ``MIX`` to one and a half times the corpus."""
    documents = _table(spark, folder, "documents")
    sources = global_positions(documents.select("source").distinct(), [SortKey("source")])
    weights = F.array(*[F.array(*map(F.lit, own)) for own in MIX])
    schedule = sources.select("source", F.get(weights, (F.col("_pos") - 1) % len(MIX)).alias("weights"))
    return mix_sources(documents, schedule, share=1.5, limit=2).select("doc_id", "size", "source_size", "target", "taken", "times")


def digests(rows: DataFrame, key: str, order: str, text: str) -> DataFrame:
    """(key, sha256) of each key's texts in order, joined by commas. Texts are
    read one after the other, so a key may have any number of them."""
    kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for own, part in zip(batch[key].to_pylist(), batch[text].to_pylist(), strict=True):
                if own == at:
                    digest.update(b",")
                else:
                    if at is not None:
                        done.append((at, digest.hexdigest()))
                    at, digest = own, hashlib.sha256()
                digest.update(part.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], [key, "sha256"])
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], kind), pa.array([digest.hexdigest()], pa.string())], [key, "sha256"])

    return rows.repartition(key).sortWithinPartitions(key, order).select(key, text).mapInArrow(work, f"{key} struct<a: long, b: long>, sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every different beginning of a conversation, and a digest of the
    conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    # An id comes once, so no list is longer than the ids in its range.
    some = ends.groupBy("node", F.floor(F.col("conv_id") / 4096).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    nodes = nodes.join(digests(some, "node", "range", "ids"), "node", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(*columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
