"""Merging suppliers and categories registered more than once, on small tables
made up for the test."""

from __future__ import annotations

from stocklens.plans.master_data import merge_duplicate_master_data
from stocklens.plans.storage import run_dir
from stocklens.sources.tables import ddl


def test_merged_tables_keep_every_row_and_merge_nothing_again(spark):
    root, out = run_dir(spark, "master-test"), run_dir(spark, "master-test")
    tables = {
        "categories": [(1, "Skincare"), (2, "skincare "), (3, "Hair")],
        "suppliers": [(5, "Acme  Ltd", "Rome"), (4, " acme ltd", None), (7, "ACME LTD", None), (8, None, None), (9, " ", None), (10, "", None)],
        "products": [{"sku": "A", "category_id": 2, "supplier_id": 5}, {"sku": "B", "category_id": 99, "supplier_id": None}],
        "purchase_orders": [{"po_id": 1, "supplier_id": 5}, {"po_id": 1, "supplier_id": 5}, {"po_id": 2, "supplier_id": 8}],
        "supplier_invoices": [{"invoice_id": 1, "supplier_id": 4}, {"invoice_id": 2, "supplier_id": 77}],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ddl(name)).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    merged = merge_duplicate_master_data(spark, root, out)
    assert sorted(map(tuple, merged.collect())) == [("categories", 2, 1, 1), ("suppliers", 5, 4, 3), ("suppliers", 7, 4, 0)]
    ids = lambda table, *columns: sorted(map(tuple, spark.read.parquet(f"{out}/{table}.parquet").select(*columns).collect()), key=str)
    assert ids("categories", "category_id", "category_name") == [(1, "Skincare"), (3, "Hair")]
    assert ids("suppliers", "supplier_id") == [(10,), (4,), (8,), (9,)]
    assert ids("products", "sku", "category_id", "supplier_id") == [("A", 1, 4), ("B", 99, None)]
    assert ids("purchase_orders", "po_id", "supplier_id") == [(1, 4), (1, 4), (2, 8)]
    assert ids("supplier_invoices", "invoice_id", "supplier_id") == [(1, 4), (2, 77)]
    assert merge_duplicate_master_data(spark, out).isEmpty()
