"""A weekly sales summary that is kept current batch by batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.numeric import lost_units
from stocklens.functions.versions import BROADCAST_KEYS, changed_versions, replaced_versions
from stocklens.plans.partitions import PartitionedStore, among
from stocklens.plans.storage import write_table

WEEK = "week_start_date"
FIGURES = ["records", "stockout_records", "units_demanded", "units_fulfilled", "units_lost"]


def _figures(sales: DataFrame, sign: int) -> DataFrame:
    """What each record adds to the summary, or takes from it (``sign`` -1)."""
    parts = [F.lit(1), (F.col("stockout_flag") == 1).cast("int"), F.col("qty_demanded"), F.col("qty_fulfilled"), lost_units()]
    return sales.select("sku", WEEK, *[(F.coalesce(part.cast("bigint"), F.lit(0)) * sign).alias(name) for name, part in zip(FIGURES, parts)])


def _totals(figures: DataFrame) -> DataFrame:
    return figures.groupBy("sku", WEEK).agg(*[F.sum(name).alias(name) for name in FIGURES])


def summary_store(spark: SparkSession, root: str) -> PartitionedStore:
    """Where ``refresh_weekly_summary`` keeps the table ``summary`` and, under
    ``records``, the record versions that each change brought."""
    return PartitionedStore(spark, root, WEEK)


def refresh_weekly_summary(store: PartitionedStore, batch: DataFrame, broadcast_keys: int = BROADCAST_KEYS) -> list[date | None]:
    """Bring the stored summary up to date with the sales rows in ``batch``,
    and return the weeks that were redone.

    The newest version of every record counts. A newer one may have moved to
    another SKU or week, so the weeks that a batch touches are those of its new
    versions and those that these replace. Only their summary is rewritten: new
    versions are added to it, those that they replace are taken off. Records are
    stored once and never rewritten. A batch that holds nothing new changes
    nothing.
    """
    spark = batch.sparkSession
    last, folder = store.last_change(), f"{store.root}/records"
    stored = spark.read.parquet(folder).where(F.col("change") <= last).drop("change") if last else None
    changed = changed_versions(stored, batch, "so_id", broadcast_keys=broadcast_keys).where("replaced is null or loaded_at > replaced.loaded_at")
    # Counts as stored once the change is complete.
    changed = write_table(changed, f"{folder}/change={last + 1}")
    change = _figures(changed, 1).unionByName(_figures(replaced_versions(changed, "so_id"), -1))
    touched = {r[WEEK]: r["count"] for r in change.groupBy(WEEK).count().collect()}
    if touched:
        store.replace({"summary": _redone(store, change, touched, broadcast_keys)}, list(touched))
    return list(touched)


def _redone(store: PartitionedStore, change: DataFrame, touched: dict[date | None, int], broadcast_keys: int) -> DataFrame:
    """The summary of the weeks in ``touched``, which holds the number of
    changes in each, after ``change``.

    Late and restated records change few of the rows of many weeks. There, the
    rows that stay the same are copied without a shuffle.
    """
    calm, changes = [], 0
    for week in sorted(touched, key=touched.get):
        changes += touched[week]
        if changes <= broadcast_keys:
            calm.append(week)
    busy = [week for week in touched if week not in calm]
    before = store.read("summary", list(touched))
    if before is None:
        return _totals(change)
    summary = _totals(change.unionByName(before).where(among(WEEK, busy)))
    before, late = before.where(among(WEEK, calm)), _totals(change.where(among(WEEK, calm)))
    groups = F.broadcast(late.select(F.col("sku").alias("_sku"), F.col(WEEK).alias("_week")))
    same = F.col("sku").eqNullSafe(F.col("_sku")) & F.col(WEEK).eqNullSafe(F.col("_week"))
    late = _totals(late.unionByName(before.join(groups, same, "left_semi")))
    return summary.unionByName(before.join(groups, same, "left_anti")).unionByName(late).where("records > 0")


WEEKLY_SUMMARY_SQL = """SELECT sku, week_start_date, count(*) AS records, count(*) FILTER (WHERE stockout_flag = 1) AS stockout_records,
  coalesce(sum(qty_demanded), 0)::BIGINT AS units_demanded, coalesce(sum(qty_fulfilled), 0)::BIGINT AS units_fulfilled,
  coalesce(sum(qty_demanded::BIGINT - qty_fulfilled), 0)::BIGINT AS units_lost
FROM (SELECT DISTINCT * FROM sales_orders QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY so_id))
GROUP BY sku, week_start_date"""
