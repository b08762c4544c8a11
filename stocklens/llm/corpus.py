"""Helpers that the corpus operators share: stored intermediate tables, row
identity, narrowing a large table by a set of keys, and cutting texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.plans.storage import run_dir, write_table

#: Rows that a task works on at once.
AT_ONCE = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Key buckets of ``narrowed``; its broadcast never exceeds this many longs.
KEY_BUCKETS = 1 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and
    read back, so that later steps neither recompute it nor depend on the
    executors that made it."""
    return write_table(df, run_dir(df.sparkSession, job))


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers a few texts at a time, unless the session already
    has a batch size of its own: Spark's default of 10,000 rows is meant for
    short ones and costs hundreds of megabytes with documents."""
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, str(AT_ONCE))


def row_hash(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells apart rows that share an id; identical rows share it."""
    return F.hash(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit("")))


def text_rows(documents: DataFrame) -> DataFrame:
    """(doc_id, row, text) of ``documents``, with ``row`` of ``row_hash``."""
    small_batches(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_hash().alias("row"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition for two tables with the columns of ``text_rows``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["row"] == right["row"])


def packed(table: DataFrame) -> DataFrame:
    """``table`` as one struct column ``all``, so that its other columns can't
    clash with names that an operator uses."""
    small_batches(table.sparkSession)
    return table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("all"))


def unpacked(df: DataFrame, table: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The columns of ``table`` out of ``all``, then ``new``, which replace
    columns of the same name."""
    taken = {name.lower() for name in new}
    own = [F.col(f"all.`{c}`").alias(c) for c in table.columns if c.lower() not in taken]
    return df.select(*own, *[value.alias(name) for name, value in new.items()])


def narrowed(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may be in ``keys`` and rows
    whose ``column`` certainly is not, without a shuffle of ``df``.

    Only the hash buckets that ``keys`` fill are broadcast: at most
    ``KEY_BUCKETS`` numbers however many keys there are.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(KEY_BUCKETS))
    filled = F.broadcast(keys.select(bucket.alias("bucket")).distinct())
    on = bucket == filled["bucket"]
    return df.join(filled, on, "left_semi"), df.join(filled, on, "left_anti")


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each string of an Arrow column; null is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def per_batch(work: Callable[[pa.RecordBatch], dict], schema: pa.Schema) -> Callable:
    """A function for ``mapInArrow`` that turns each batch into the columns
    that ``work`` returns for it, a few rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                yield pa.RecordBatch.from_pydict(work(batch.slice(at, AT_ONCE)), schema=schema)

    return run


def ddl(schema: pa.Schema) -> str:
    """``schema`` as Spark writes it."""
    kinds = {pa.int64(): "long", pa.int32(): "int", pa.float64(): "double", pa.string(): "string", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"`{f.name}` {kinds[f.type]}" for f in schema)


#: What a function that cuts parts out of texts returns for each.
KEEPS = "text binary, n_units long, n_removed long, n_spans long"


def keeps(rows: list[dict]) -> pa.Array:
    return pa.array(rows, pa.struct([("text", pa.binary()), ("n_units", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def joined(parts: list[dict]) -> list[tuple[int, int]]:
    """Parts of one text in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((p["start"], p["end"]) for p in parts):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_documents(documents: DataFrame, parts: DataFrame, cut: Callable, n_units: str, kept: str | None = None) -> DataFrame:
    """``documents`` after ``cut(text, parts)``, with ``parts`` per row as
    ``windows.gathered`` returns them.

    Texts that no part can concern are not shuffled. The cut text replaces
    ``text``, or goes as bytes into the column ``kept``. Null texts stay null.
    """
    parts = stored(parts, "parts")
    wide = packed(documents).select("all", F.col("all.doc_id").cast("long").alias("doc_id"), row_hash("all.doc_id", "all.text").alias("row"))
    touched, clear = narrowed(wide, parts, "doc_id")
    touched = touched.join(parts, same_row(touched, parts), "left").select("all", "parts")
    both = touched.unionByName(clear.select("all", F.lit(None).cast(parts.schema["parts"].dataType).alias("parts")))
    both = both.select("all", F.arrow_udf(cut, KEEPS)("all.text", "parts").alias("cut"))
    text = F.col("cut.text") if kept else F.when(F.col("all.text").isNotNull(), F.col("cut.text").cast("string"))
    return unpacked(both, documents, {kept or "text": text, n_units: F.col("cut.n_units"), "n_removed": F.col("cut.n_removed"), "n_spans": F.col("cut.n_spans")})
