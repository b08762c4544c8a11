"""Keeping tables and figures current from the fact feeds as they arrive.

A feed is a folder that receives Parquet files of fact rows in load-time
order. Every job here is a Structured Streaming query with a checkpoint, so
it can be stopped and restarted at any point: Spark replays an unfinished
micro-batch under the same batch id, and each batch writes only to a
location named by that id (overwriting it on replay), which makes a replay
harmless.

Batch outputs live under ``<target>/batch=<id>``; a small log under
``<target>/_log`` records finished ids so the next batch knows which output
is the latest.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.numeric import lost_units, round_ratio
from stocklens.functions.versions import changed_versions, current_versions, replaced_versions
from stocklens.plans.storage import write_table
from stocklens.sources.tables import apply_declared_types, ddl


def read_feed(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder ``source`` of ``table`` as a typed stream.

    All files that have arrived form one micro-batch, so their order within
    it does not matter. ``files_per_trigger`` cuts batches smaller, oldest
    files first; that is only right for feeds whose files are each complete
    up to a load time.
    """
    reader = spark.readStream.schema(ddl(table))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return apply_declared_types(reader.parquet(source), table)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _finished_before(spark: SparkSession, target: str, batch_id: int) -> int | None:
    log = _read_or_none(spark, f"{target}/_log")
    if log is None:
        return None
    row = log.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()
    return row[0]


def _finish(spark: SparkSession, target: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(f"{target}/_log")


def latest_output(spark: SparkSession, target: str, figures: bool = False) -> DataFrame:
    """The output of the latest finished batch under ``target`` (with
    ``figures``, the figures written beside it)."""
    last = _finished_before(spark, target, 1 << 62)
    if last is None:
        raise RuntimeError(f"no finished batch under {target}")
    folder = f"{target}_figures" if figures else target
    return spark.read.parquet(f"{folder}/batch={last}")


def all_outputs(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The union of all finished batch outputs under ``target`` (those with
    an id below ``before``), or None."""
    df = _read_or_none(spark, target)
    if df is None:
        return None
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    dropped = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if dropped:
        raise RuntimeError(f"{dropped} rows came after later ones had closed their time and were not counted")


def merge_current(stream: DataFrame, key: str, target: str, checkpoint: str,
                  figures: "Figures | None" = None) -> None:
    """Keep the newest version per ``key`` from ``stream``, to be read with
    ``current_rows``; an older or repeated version changes nothing. With
    ``figures``, also keep those figures per batch under ``<target>_figures``.

    A batch regroups only the keys it carries and adds only the rows that it
    changes, so what it writes doesn't grow with the table. The figures are
    kept as additive parts per group (under ``<target>_parts``): a batch adds
    the parts of its records' new versions and subtracts those of the versions
    they replace, so the table is never aggregated as a whole.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _finished_before(spark, target, batch_id)
        changed = changed_versions(all_outputs(spark, target, before=batch_id), batch, key)
        changed = write_table(changed, f"{target}/batch={batch_id}")
        if figures is not None:
            parts_before = None if prev is None else spark.read.parquet(f"{target}_parts/batch={prev}")
            parts = figures.update(parts_before, replaced_versions(changed, key), changed)
            written = write_table(parts, f"{target}_parts/batch={batch_id}")
            write_table(figures.finish(written), f"{target}_figures/batch={batch_id}")
        _finish(spark, target, batch_id)

    _run(stream, checkpoint, handle)


def current_rows(spark: SparkSession, target: str, key: str) -> DataFrame | None:
    """The newest version per ``key`` that ``merge_current`` keeps under
    ``target``; None before its first batch."""
    rows = all_outputs(spark, target)
    return None if rows is None else current_versions(rows.drop("replaced"), key)


def append_distinct(stream: DataFrame, identity: list[str], target: str, checkpoint: str,
                    time_col: str = "loaded_at") -> None:
    """Append each distinct row of ``stream`` to ``target`` once; a row equal
    in ``identity`` to one already written is skipped. Earlier output is
    read only within the batch's range of ``time_col`` (rows equal in
    identity share it), which Parquet statistics prune."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(identity)
        earlier = all_outputs(spark, target, before=batch_id)
        if earlier is not None:
            lo, hi = batch.agg(F.min(time_col), F.max(time_col)).first()
            if lo is not None:
                seen = earlier.where(F.col(time_col).between(lo, hi)).select(*identity)
                rows = rows.join(seen, _null_safe(rows, seen, identity), "left_anti")
        rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        _finish(spark, target, batch_id)

    _run(stream, checkpoint, handle)


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def first_alerts(stream: DataFrame, keys: list[str], order: list[str], condition: Column,
                 payload: list[Column], target: str, checkpoint: str) -> None:
    """One alert per ``keys`` from its earliest qualifying row (least
    ``order``), written once: keys alerted by an earlier batch are skipped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cand = batch.where(condition)
        best = cand.groupBy(*keys).agg(
            F.min(F.struct(*[F.col(o) for o in order], *payload)).alias("_best")
        ).select(*keys, "_best.*")
        earlier = all_outputs(spark, target, before=batch_id)
        if earlier is not None:
            seen = earlier.select(*keys)
            best = best.join(seen, _null_safe(best, seen, keys), "left_anti")
        best.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        _finish(spark, target, batch_id)

    _run(stream, checkpoint, handle)


def weekly_stockout_counts(stream: DataFrame, target: str, checkpoint: str,
                           window_days: int = 28) -> None:
    """Weekly stockout counts from the sales feed. A row counts if its week
    is known and it arrived before the week start plus ``window_days``;
    later rows are counted as late and never change the figures. Exact
    repeats count once; the repeat state is bounded by a one-day watermark
    on load time."""
    deadline = F.timestamp_seconds(F.unix_date(F.date_add("week_start_date", window_days)).cast("bigint") * 86400)
    s = (
        stream.where(F.col("week_start_date").isNotNull())
        .withWatermark("loaded_at", "1 day")
        .dropDuplicatesWithinWatermark(["so_id", "loaded_at"])
        .withColumn("_ok", F.col("loaded_at") < deadline)
    )
    agg = s.groupBy("week_start_date").agg(
        F.count_if(F.col("_ok")).alias("rows"),
        F.count_if(F.col("_ok") & (F.col("stockout_flag") == 1)).alias("stockout_rows"),
        F.sum(F.when(F.col("_ok"), lost_units())).alias("units_lost"),
        F.count_if(~F.col("_ok")).alias("late_rows"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        _finish(batch.sparkSession, target, batch_id)

    _run(agg, checkpoint, handle, mode="complete")


@dataclass(frozen=True)
class Figures:
    """Figures per ``group`` built from additive ``parts`` (a column per
    record, summed per group); ``finish`` turns summed parts into figures.
    ``records`` names the part counting records: a group left with none is
    dropped."""

    group: tuple[str, ...]
    parts: tuple[tuple[str, Callable[[], Column]], ...]
    records: str
    finish_parts: Callable[[DataFrame], DataFrame]

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*self.group, *[(make() * F.lit(sign)).alias(name) for name, make in self.parts])

    def update(self, parts: DataFrame | None, before: DataFrame | None, after: DataFrame) -> DataFrame:
        """Summed parts after replacing the records ``before`` by ``after``."""
        delta = self._signed(after, 1)
        if before is not None:
            delta = delta.unionByName(self._signed(before, -1))
        if parts is not None:
            delta = parts.unionByName(delta)
        summed = delta.groupBy(*self.group).agg(*[F.sum(name).alias(name) for name, _ in self.parts])
        return summed.where(F.col(self.records) != 0)

    def finish(self, parts: DataFrame) -> DataFrame:
        return self.finish_parts(parts)

    def of(self, current: DataFrame) -> DataFrame:
        """The figures of a whole snapshot at once."""
        return self.finish(self.update(None, None, current))


def _ones(cond: Column | None = None) -> Column:
    return F.lit(1).cast("bigint") if cond is None else F.when(cond, 1).otherwise(0).cast("bigint")


def _lead_time() -> Column:
    return F.col("actual_lead_time_days").cast("bigint")


# Orders, mean actual lead time and late orders per supplier id.
supplier_figures = Figures(
    group=("supplier_id",),
    parts=(
        ("orders", _ones),
        ("_s", _lead_time),
        ("_n", lambda: _ones(F.col("actual_lead_time_days").isNotNull())),
        ("late_orders", lambda: _ones(F.col("actual_lead_time_days") > F.col("promised_lead_time_days"))),
    ),
    records="orders",
    finish_parts=lambda g: g.select(
        "supplier_id", "orders",
        round_ratio(F.col("_s"), F.col("_n"), 2, "decimal(12,2)").alias("avg_actual_days"),
        "late_orders"),
)


# Current records, units lost and stockout records per SKU.
sku_lost_figures = Figures(
    group=("sku",),
    parts=(
        ("records", _ones),
        ("units_lost", lambda: lost_units().cast("bigint")),
        ("_lost_n", lambda: _ones(lost_units().isNotNull())),
        ("stockout_records", lambda: _ones(F.col("stockout_flag") == 1)),
    ),
    records="records",
    # Units lost stay null for a SKU none of whose current records has both
    # quantities.
    finish_parts=lambda g: g.select(
        "sku", "records",
        F.when(F.col("_lost_n") > 0, F.col("units_lost")).alias("units_lost"),
        "stockout_records"),
)


def stock_changes(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Both fact feeds as one stream of ``record`` (feed and number), its SKU
    and the units it brings in or takes out of stock."""
    none = F.lit(None).cast("bigint")
    received = F.when(F.col("received_date").isNotNull(), F.col("qty_ordered").cast("bigint"))
    record = lambda feed, number: F.struct(F.lit(feed).alias("feed"), F.col(number).alias("number")).alias("record")
    return orders.select(record("orders", "po_id"), "sku", "loaded_at", received.alias("units_in"), none.alias("units_out")).unionByName(
        sales.select(record("sales", "so_id"), "sku", "loaded_at", none.alias("units_in"), F.col("qty_fulfilled").cast("bigint").alias("units_out"))
    )


def stock_figures(products: DataFrame) -> Figures:
    """Units received, units sold and stock on hand of every product, from the
    records of ``stock_changes``. Stock can fall below zero, and is unknown
    for a product without a starting stock."""
    total = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    on_hand = F.col("starting_stock") + total("units_in") - total("units_out")
    return Figures(
        group=("sku",),
        parts=(("records", _ones), ("units_in", lambda: total("units_in")), ("units_out", lambda: total("units_out"))),
        records="records",
        finish_parts=lambda g: products.select("sku", "starting_stock").join(g, "sku", "left").select(
            "sku", total("units_in").alias("units_received"), total("units_out").alias("units_sold"), on_hand.cast("bigint").alias("stock_on_hand")),
    )
