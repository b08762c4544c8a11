"""Preparing a text corpus for training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one
before it kept and returns documents with the same columns; the last returns
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.corpus import stored
from stocklens.llm.decontamination import drop_contaminated
from stocklens.llm.packing import pack_documents
from stocklens.llm.queries import held_out, tokenizer_file
from stocklens.llm.simhash import drop_near_duplicates
from stocklens.llm.substring_dedup import drop_repeated_passages
from stocklens.llm.toxicity import drop_toxic, train_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a model trained on the labels rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return drop_toxic(docs, train_toxicity(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, words=4, distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 20 words that occur earlier in the corpus. Documents
    of which no word is left go; ``n_chars``, if there is one, follows the text.
    All other columns stay as they are, whatever their names."""
    others = [c for c in docs.columns if c != "text"]
    cut = drop_repeated_passages(docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")), words=20)
    kept = {c: F.col(f"others.`{c}`") for c in others} | {"text": F.col("text")}
    if "n_chars" in kept:
        kind = docs.schema["n_chars"].dataType
        kept["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(kept["n_chars"])
    return cut.where("n_removed = 0 or n_removed < n_words").select(*[kept[c].alias(c) for c in docs.columns])


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold passages of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), length=10)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file(), size=4096, end=1)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each written and
    read again before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
