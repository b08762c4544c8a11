"""Stock on hand from both feeds in many small batches, against a plain loop.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from stocklens.functions.versions import current_versions
from stocklens.plans.history import merge_newest, read_version
from stocklens.plans.storage import run_dir
from stocklens.sources.tables import apply_declared_types, ddl
from stocklens.streaming import feeds


def _rows(seed: int, number: str, units: str) -> list[dict]:
    """Versions of a few records that change SKU and units, in load order."""
    random.seed(seed)
    rows = [
        {number: random.randint(1, 8), "sku": random.choice(["A", "B", "unknown", None]), units: random.choice([None, 0, 3, 10]),
         "received_date": random.choice([None, dt.date(2024, 2, 1)]), "loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)}
        for hour in range(24)
    ]
    return [*rows, rows[3], rows[-1]]  # two exact repeats, one of them late


def _drop(spark, folder: str, table: str, rows: list[dict], part: int) -> None:
    typed = apply_declared_types(spark.createDataFrame(rows, ddl(table)), table)
    typed.coalesce(1).write.parquet(f"{folder}/part={part}")


def _sum(rows: list[dict], number: str, units: str, sku: str) -> int:
    last = {}
    for row in sorted(rows, key=lambda r: r["loaded_at"]):
        last[row[number]] = row
    return sum(r[units] or 0 for r in last.values() if r["sku"] == sku and (number == "so_id" or r["received_date"]))


def test_small_batches_and_restarts_give_the_stock_of_the_newest_records(spark):
    work = run_dir(spark, "stock-test")
    products = spark.createDataFrame([{"sku": "A", "starting_stock": 5}, {"sku": "B"}, {"sku": "C", "starting_stock": 7}], ddl("products"))
    orders, sales = _rows(1, "po_id", "qty_ordered"), _rows(2, "so_id", "qty_fulfilled")
    for start in (0, 13):  # a restart after half of the files
        for part in range(start, start + 13, 7):
            end = min(part + 7, start + 13)
            _drop(spark, f"{work}/orders", "purchase_orders", orders[part:end], part)
            _drop(spark, f"{work}/sales", "sales_orders", [{k: v for k, v in r.items() if k != "received_date"} for r in sales[part:end]], part)
        changes = feeds.stock_changes(
            feeds.read_feed(spark, f"{work}/orders/*", "purchase_orders", 1), feeds.read_feed(spark, f"{work}/sales/*", "sales_orders", 1)
        )
        feeds.merge_current(changes, "record", f"{work}/target", f"{work}/checkpoint", feeds.stock_figures(products))
    got = {r.sku: tuple(r)[1:] for r in feeds.latest_output(spark, f"{work}/target", figures=True).collect()}
    a_in, a_out = _sum(orders, "po_id", "qty_ordered", "A"), _sum(sales, "so_id", "qty_fulfilled", "A")
    b_in, b_out = _sum(orders, "po_id", "qty_ordered", "B"), _sum(sales, "so_id", "qty_fulfilled", "B")
    assert got == {"A": (a_in, a_out, 5 + a_in - a_out), "B": (b_in, b_out, None), "C": (0, 0, 7)}
    records = {r["po_id"] for r in orders} | {-r["so_id"] for r in sales}
    assert feeds.current_rows(spark, f"{work}/target", "record").count() == len(records)


def test_a_version_adds_only_changed_rows_and_can_be_read_later(spark):
    store = run_dir(spark, "versions-test")
    rows = spark.createDataFrame(_rows(3, "po_id", "qty_ordered"), ddl("purchase_orders"))
    early, late = rows.where("loaded_at < '2024-01-01 12:00:00'"), rows.where("loaded_at >= '2024-01-01 12:00:00'")
    version = 0
    for batch in (early, late, late):
        version = merge_newest(spark, store, version, batch, "po_id")
    assert spark.read.parquet(f"{store}/version=3").isEmpty()
    for version, expected in ((1, early), (2, rows), (3, rows)):
        assert sorted(map(str, read_version(spark, store, version, "po_id").collect())) == sorted(map(str, current_versions(expected, "po_id").collect()))
