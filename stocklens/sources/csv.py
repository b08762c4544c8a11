"""Loading the six tables from CSV exports with a header row.

Fields are read by position as text, then typed with the declared rules
(decimals rounded half away from zero to their scale). A line that does not
split into the right number of fields, or holds a value that does not parse
into its type, is set aside whole with its reason; no line is ever partly
loaded. Text is kept byte for byte: surrounding spaces, quotes, line breaks
and non-ASCII letters survive.

A quoted field may span lines, so a quote that is never closed looks at first
like a long field. Spark's own reader then takes all that follows for part of
it. Here the lines of a file are put together one record at a time: if no
later line ends the field properly, only the line with the open quote is set
aside, and reading goes on with the next. That needs the lines of a file in
order, so a file is read from start to end by one task, without a shuffle;
exports should be split into many files.
"""

from __future__ import annotations

import csv
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.sources.tables import DECLARED_TYPES, TABLE_NAMES

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
#: Most lines that a quoted field may span. A quote that is open for longer is a fault.
LONGEST_FIELD = 1000
#: Hadoop's settings for lines that end with a line feed only, and for files that aren't split.
WHOLE_FILES = {"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.minsize": str(2**62)}


def fields_of(record: str) -> list[str | None] | None:
    """The fields of one record. An empty field is null, and an empty quoted
    one is an empty text. None if a quote is open or out of place."""
    if '"' not in record and "\r" not in record:
        return [field or None for field in record.split(",")]
    try:
        return next(csv.reader([record.removesuffix("\r")], quoting=csv.QUOTE_NOTNULL, strict=True), [])
    except csv.Error:
        return None


def records(lines: Iterator[str], n_fields: int) -> Iterator[tuple[str, list[str | None] | None]]:
    """Each record in the ``lines`` of a file as text and fields, which are
    None if it doesn't have ``n_fields`` of them."""
    waiting: deque[str] = deque()
    while waiting or (line := next(lines, None)) is not None:
        line = waiting.popleft() if waiting else line
        found = fields_of(line)
        if found is None and '"' in line:
            # The field may go on; the lines that are tried stay in ``waiting``.
            text = line
            for i in range(LONGEST_FIELD):
                if i == len(waiting):
                    if (more := next(lines, None)) is None:
                        break
                    waiting.append(more)
                text += "\n" + waiting[i]
                if '"' in waiting[i] and len(whole := fields_of(text) or []) == n_fields:
                    line, found = text, whole
                    for _ in range(i + 1):
                        waiting.popleft()
                    break
        yield line, found if found is not None and len(found) == n_fields else None


def record_reader(n_fields: int) -> Callable[[Iterator[tuple[int, str]]], Iterator[tuple]]:
    """For ``mapPartitions`` over the (place, line) pairs of one file: a row
    for each record with its text, whether it is well formed, and its fields,
    null if it isn't."""
    def read(lines: Iterator[tuple[int, str]]) -> Iterator[tuple]:
        texts = (line for _, line in lines)
        next(texts, None)  # the header
        for line, found in records(texts, n_fields):
            yield line, found is not None, *(found or [None] * n_fields)

    return read


def read_csv_table(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of the CSV files of ``table`` at ``path``.
    Rejected lines have their text in ``line``, their raw fields if they have
    the right number, and a ``reason``. Empty lines are left out."""
    cols = DECLARED_TYPES[table]
    files = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text", conf=WHOLE_FILES
    )
    fields = ", ".join(f"`{n}` string" for n, _ in cols)
    raw = spark.createDataFrame(files.mapPartitions(record_reader(len(cols))), f"line string, well_formed boolean, {fields}", verifySchema=False)
    bad_value = reduce(
        lambda a, b: a | b,
        [F.col(n).isNotNull() & F.col(n).try_cast(t).isNull() for n, t in cols if t != "string"],
        F.lit(False),
    )
    reason = F.when(~F.col("well_formed"), F.lit("malformed line")).when(bad_value, F.lit("value does not parse"))
    tagged = raw.where("line not in ('', '\r')").withColumn("reason", reason).drop("well_formed")
    good = tagged.where(F.col("reason").isNull()).select(*[(F.col(n) if t == "string" else F.col(n).try_cast(t)).alias(n) for n, t in cols])
    return good, tagged.where(F.col("reason").isNotNull())


def load_csv_tables(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Load each table's CSV export from ``paths`` and write the typed rows
    to ``out/<table>.parquet`` and the rejected lines to
    ``out/rejected/<table>``. Returns rows loaded and rejected per table."""
    frames = []
    for t in TABLE_NAMES:
        good, bad = read_csv_table(spark, paths[t], t)
        good.write.mode("overwrite").parquet(f"{out}/{t}.parquet")
        bad.write.mode("overwrite").parquet(f"{out}/rejected/{t}")
        loaded = spark.read.parquet(f"{out}/{t}.parquet").agg(F.count(F.lit(1)).alias("n"))
        rejected = spark.read.parquet(f"{out}/rejected/{t}").agg(F.count(F.lit(1)).alias("n"))
        frames.append(loaded.select(F.lit(t).alias("table_name"), F.col("n").alias("rows_loaded"),
                                    F.lit(None).cast("bigint").alias("rows_rejected")))
        frames.append(rejected.select(F.lit(t).alias("table_name"), F.lit(None).cast("bigint").alias("rows_loaded"),
                                      F.col("n").alias("rows_rejected")))
    return reduce(lambda a, b: a.unionByName(b), frames).groupBy("table_name").agg(
        F.max("rows_loaded").alias("rows_loaded"), F.max("rows_rejected").alias("rows_rejected")
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV with a header, readable by :func:`read_csv_table`."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
