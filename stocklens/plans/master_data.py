"""The job that merges suppliers and categories registered more than once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators.master_data import merged_ids, references_changed, with_kept_ids, without_merged
from stocklens.plans.storage import run_dir, write_table
from stocklens.sources.tables import Tables


def merge_duplicate_master_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge suppliers and categories that are registered more than once, write
    all tables that name them under ``out`` (default: a new folder), and return
    one row for each merged id with the number of references changed.

    Values other than the replaced ids are written as they were delivered, and
    the tables under ``out`` can be read like those under ``root``.
    """
    t, out = Tables(spark, root, typed=False), out or run_dir(spark, "merge_duplicate_master_data")
    categories = write_table(merged_ids(t.categories, "category_id", "category_name"), f"{out}/merged/categories")
    suppliers = write_table(merged_ids(t.suppliers, "supplier_id", "supplier_name"), f"{out}/merged/suppliers")
    tables = {
        "categories": without_merged(t.categories, "category_id", categories),
        "suppliers": without_merged(t.suppliers, "supplier_id", suppliers),
        "products": with_kept_ids(with_kept_ids(t.products, "category_id", categories), "supplier_id", suppliers),
        "purchase_orders": with_kept_ids(t.purchase_orders, "supplier_id", suppliers),
        "supplier_invoices": with_kept_ids(t.supplier_invoices, "supplier_id", suppliers),
    }
    with ThreadPoolExecutor() as pool:  # the tables don't depend on each other
        list(pool.map(lambda name: write_table(tables[name], f"{out}/{name}.parquet"), tables))
    changed = references_changed(categories, "category_id", [t.products]).select(F.lit("categories").alias("table_name"), "*")
    return changed.unionByName(
        references_changed(suppliers, "supplier_id", [t.products, t.purchase_orders, t.supplier_invoices]).select(F.lit("suppliers").alias("table_name"), "*")
    )
