"""The whole analysis in one job: load, check, analyse, write every result.

Checks run before analyses and never stop the run. Each result is written
as its own table under one output folder that a rerun replaces, and the job
returns the row count of every result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.plans import analyses
from stocklens.plans.loading import typed_load
from stocklens.plans.storage import fixed_dir
from stocklens.sources.tables import TABLE_NAMES, read_raw

CHECKS = [
    "constraint_violations",
    "table_row_counts",
    "orphan_po_skus",
    "orphan_product_categories",
    "orphan_product_suppliers",
    "orphan_product_warehouses",
    "impossible_receipt_dates",
    "negative_stock",
]

ANALYSES = [
    "inventory_snapshot",
    "category_revenue",
    "abc_classification",
    "abc_tier_summary",
    "revenue_quartiles",
    "reorder_points",
    "stockout_frequency",
    "lost_revenue",
    "stockout_streaks",
    "supplier_reliability",
    "slowest_products",
    "supplier_lead_time_trend",
    "category_turnover",
    "warehouse_stockouts",
    "shipping_efficiency",
    "monthly_stockouts",
    "monthly_stockout_change",
    "defect_quartile_stockouts",
    "inspection_lead_time_spread",
    "sku_risk",
    "city_category_risk",
]


def _count(spark: SparkSession, out: str, name: str) -> DataFrame:
    return (
        spark.read.parquet(f"{out}/results/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("query_name"), "row_count")
    )


def run_all(spark: SparkSession, root: str, out: str, parallelism: int = 4) -> DataFrame:
    """Type the raw tables under ``root`` into ``out/tables``, then run the
    checks and analyses on them, writing each to ``out/results/<name>``."""
    raw = {t: read_raw(spark, root, t) for t in TABLE_NAMES}
    typed_root = f"{out}/tables"
    typed_load(raw, typed_root).write.mode("overwrite").parquet(f"{out}/results/load_typed_tables")

    def run(name: str) -> None:
        getattr(analyses, name)(spark, typed_root).write.mode("overwrite").parquet(f"{out}/results/{name}")

    # Results are independent of each other, so Spark runs several jobs at
    # once; all checks finish before the first analysis starts.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(run, CHECKS))
        list(pool.map(run, ANALYSES))
    counts = [_count(spark, out, name) for name in ["load_typed_tables"] + CHECKS + ANALYSES]
    return reduce(lambda a, b: a.unionByName(b), counts)


def full_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    return run_all(spark, root, fixed_dir(spark, "full_analysis_run"))
