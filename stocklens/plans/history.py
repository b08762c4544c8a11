"""Jobs that keep tables of record versions and the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.versions import changed_versions, current_versions
from stocklens.operators import replenishment
from stocklens.plans.storage import run_dir, write_table
from stocklens.sources.tables import Tables


def merge_newest(spark: SparkSession, store: str, version: int, batch: DataFrame, key: str) -> int:
    """Merge ``batch`` into the table kept under ``store`` at ``version``
    (0: empty) and return the new version number.

    A version adds only the rows that changed, so what is written follows the
    batch and not the table. An older or equal incoming row changes nothing.
    """
    stored = None if version == 0 else _rows_until(spark, store, version)
    write_table(changed_versions(stored, batch, key).drop("replaced"), f"{store}/version={version + 1}")
    return version + 1


def _rows_until(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.parquet(store).where(F.col("version") <= version).drop("version")


def read_version(spark: SparkSession, store: str, version: int, key: str) -> DataFrame:
    """The table as of ``version``: per ``key`` the row with the greatest
    ``loaded_at``."""
    return current_versions(_rows_until(spark, store, version), key)


def inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Roll stock forward for every product and week, write the ledger,
    and return it as written."""
    t = Tables(spark, root)
    ledger = replenishment.inventory_ledger(t.products, t.sales_orders, t.purchase_orders)
    return write_table(ledger, f"{run_dir(spark, 'inventory_ledger')}/ledger")


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Recorded stock against the rolled-forward ledger."""
    t = Tables(spark, root)
    ledger = replenishment.inventory_ledger(t.products, t.sales_orders, t.purchase_orders)
    return replenishment.stock_reconciliation(ledger, t.sales_orders)


def warehouse_weekly_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Weeks of demand covered by ledger stock per warehouse and week."""
    t = Tables(spark, root)
    ledger = replenishment.inventory_ledger(t.products, t.sales_orders, t.purchase_orders)
    return replenishment.warehouse_stock_cover(ledger, t.products)
