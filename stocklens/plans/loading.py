"""Loading, checking and publishing the six tables."""

from __future__ import annotations

import uuid

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import validation
from stocklens.plans.storage import fixed_dir, run_dir, write_table
from stocklens.sources.tables import DECLARED_TYPES, TABLE_NAMES, apply_declared_types, read_raw


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_load(raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Apply the declared types to each raw table and write it to
    ``out/<table>``. Returns per table: rows read, rows written and values
    that became null because they did not fit their type."""
    frames = []
    for t in TABLE_NAMES:
        df = raw[t]
        write_table(apply_declared_types(df, t), f"{out}/{t}.parquet")
        nulled = [
            F.count_if(F.col(n).isNotNull() & F.col(n).try_cast(typ).isNull())
            for n, typ in DECLARED_TYPES[t]
            if typ != "string"
        ]
        read = df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            reduce(lambda a, b: a + b, nulled).alias("values_nulled"),
        ).select(F.lit(t).alias("table_name"), "rows_read", F.lit(None).cast("bigint").alias("rows_written"),
                 "values_nulled")
        written = df.sparkSession.read.parquet(f"{out}/{t}.parquet").agg(
            F.count(F.lit(1)).alias("rows_written")
        ).select(F.lit(t).alias("table_name"), F.lit(None).cast("bigint").alias("rows_read"), "rows_written",
                 F.lit(None).cast("bigint").alias("values_nulled"))
        frames += [read, written]
    return _union(frames).groupBy("table_name").agg(
        F.max("rows_read").alias("rows_read"),
        F.max("rows_written").alias("rows_written"),
        F.max("values_nulled").alias("values_nulled"),
    )


def load_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the six raw tables under ``root``, type them and write them."""
    raw = {t: read_raw(spark, root, t) for t in TABLE_NAMES}
    return typed_load(raw, run_dir(spark, "typed_tables"))


def publish(tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Replace the six tables under ``store`` with ``tables``, parents first,
    only when no declared rule is broken; otherwise change nothing.

    Every publication is a new folder. It counts from when its name is added
    to the list of publications, after all six tables are written, so readers
    (``published_tables``) see all old tables or all new ones.
    """
    violations = validation.constraint_violations(tables).count()
    passed = violations == 0
    counts = _union([
        tables[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in TABLE_NAMES
    ])
    if passed:
        version = uuid.uuid4().hex
        written = {t: write_table(tables[t], f"{store}/{version}/{t}.parquet") for t in TABLE_NAMES}
        listed = written["products"].sparkSession.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
        listed.write.mode("append").parquet(f"{store}/publications")
        counts = _union([
            written[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in TABLE_NAMES
        ])
    return counts.withColumn("published", F.lit(passed))


def published_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The six tables of the latest publication under ``store``."""
    latest = spark.read.parquet(f"{store}/publications").agg(F.max_by("version", "published_at")).first()[0]
    return {t: spark.read.parquet(f"{store}/{latest}/{t}.parquet") for t in TABLE_NAMES}


def publish_validated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the typed tables under ``root`` to the shared store when they
    pass every rule."""
    from stocklens.sources.tables import Tables

    return publish(Tables(spark, root).all(), fixed_dir(spark, "published"))


def quarantine(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table's valid rows to ``out/valid/<table>`` and its broken
    rows, with the rules they break, to ``out/quarantine/<table>``; return
    the quarantined row count per table and rule."""
    written = {}
    for t in TABLE_NAMES:
        valid, bad = validation.split_invalid_rows(tables, t)
        write_table(valid, f"{out}/valid/{t}.parquet")
        written[t] = write_table(bad, f"{out}/quarantine/{t}")
    return validation.quarantine_counts(written)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    from stocklens.sources.tables import Tables

    return quarantine(Tables(spark, root).all(), run_dir(spark, "quarantine"))
