"""Hand-worked cases for the unusual rules, on small tables made up for the
tests. Each expected value follows from the rule by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocklens.functions.ordering import SortKey, global_positions
from stocklens.operators import catalog, replenishment, stockouts, suppliers
from stocklens.sources.tables import DECLARED_TYPES, ddl

D = Decimal
MONDAY = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def table(spark, name, rows):
    """A typed table from dicts; columns left out are null."""
    cols = [c for c, _ in DECLARED_TYPES[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl(name))


def products(spark, rows):
    return table(spark, "products", rows)


def sales(spark, rows):
    out = []
    for i, r in enumerate(rows, 1):
        out.append({"so_id": i, "loaded_at": TS, **r})
    return table(spark, "sales_orders", out)


def orders(spark, rows):
    out = []
    for i, r in enumerate(rows, 1):
        out.append({"po_id": i, "loaded_at": TS, **r})
    return table(spark, "purchase_orders", out)


def test_days_of_supply_rounding(spark):
    p = products(spark, [
        {"sku": "A", "category_id": 1, "starting_stock": 1, "annual_units_sold": 4},
        {"sku": "B", "category_id": 1, "starting_stock": 100, "annual_units_sold": 1},
        {"sku": "C", "category_id": 1, "starting_stock": 0, "annual_units_sold": 9},
        {"sku": "D", "category_id": 1, "starting_stock": 5, "annual_units_sold": 0},
    ])
    c = table(spark, "categories", [{"category_id": 1, "category_name": "x"}])
    got = {r.sku: r.days_of_supply for r in catalog.inventory_snapshot(p, c).collect()}
    assert got == {"A": D("91.3"), "B": D("36500.0"), "C": D("0.0"), "D": None}


@pytest.mark.parametrize("demand,leads,want", [
    ([10, 20, 30], [14, 42], (D("4.00"), D("33"), D("113"))),
    ([10, 20, 30], [3, 4], (D("0.50"), D("17"), D("27"))),
    ([10], [7], (D("1.00"), D("0"), D("10"))),
])
def test_reorder_points(spark, demand, leads, want):
    s = sales(spark, [{"sku": "A", "qty_demanded": d} for d in demand])
    o = orders(spark, [{"sku": "A", "actual_lead_time_days": lt} for lt in leads])
    r = replenishment.reorder_points(s, o).collect()[0]
    assert (r.avg_lead_time_weeks, r.safety_stock, r.reorder_point) == want


def test_rate_rounds_half_up(spark):
    rows = [{"sku": "A", "stockout_flag": 1, "qty_demanded": 5, "qty_fulfilled": 3}]
    rows += [{"sku": "A", "stockout_flag": 0, "qty_demanded": 5, "qty_fulfilled": 5}] * 15
    rows += [{"sku": "B", "stockout_flag": 1, "qty_demanded": 5, "qty_fulfilled": 5}]
    got = {r.sku: r.stockout_rate_pct for r in stockouts.stockout_frequency(sales(spark, rows)).collect()}
    assert got == {"A": D("6.3")}


def test_streaks(spark):
    flags = [1, 1, 0, 1, 1, 1]
    rows = [{"sku": "A", "week_start_date": MONDAY + dt.timedelta(weeks=i), "stockout_flag": f}
            for i, f in enumerate(flags)]
    rows += [{"sku": "B", "week_start_date": MONDAY + dt.timedelta(weeks=w), "stockout_flag": 1} for w in (0, 1, 4)]
    got = {r.sku: r.longest_stockout_streak_weeks for r in stockouts.stockout_streaks(sales(spark, rows)).collect()}
    assert got == {"A": 3, "B": 3}
    full = {r.sku: (r.streaks, r.longest_streak, r.longest_start)
            for r in stockouts.stockout_streaks_all(sales(spark, rows)).collect()}
    assert full["A"] == (2, 3, MONDAY + dt.timedelta(weeks=3))


def test_supplier_reliability_case(spark):
    o = orders(spark, [{"supplier_id": 1, "promised_lead_time_days": 10, "actual_lead_time_days": a}
                       for a in (10, 12, None)])
    s = table(spark, "suppliers", [{"supplier_id": 1, "supplier_name": "S"}])
    r = suppliers.supplier_reliability(o, s).collect()[0]
    assert (r.total_pos, r.avg_actual_days, r.lead_time_stddev, r.late_delivery_rate_pct) == (
        3, D("11.0"), D("1.4"), D("33.3"))


def test_slowness_rank_uses_unrounded_means(spark):
    rows = []
    for sku, leads in (("a", [10, 10.08]), ("b", [10, 10.08]), ("c", [10, 10.02])):
        rows += [{"sku": sku, "supplier_id": 1, "actual_lead_time_days": int(x * 100)} for x in leads]
    o = orders(spark, rows)
    s = table(spark, "suppliers", [{"supplier_id": 1, "supplier_name": "S"}])
    got = {r.sku: r.slowness_rank for r in suppliers.slowest_products(o, s).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


@pytest.mark.parametrize("leads,want", [([10, 30, 5, 16], D("2.00")), ([10, None, 5, 16], D("11.00"))])
def test_trend(spark, leads, want):
    o = orders(spark, [{"supplier_id": 1, "order_date": MONDAY + dt.timedelta(days=i), "actual_lead_time_days": a}
                       for i, a in enumerate(leads)])
    s = table(spark, "suppliers", [{"supplier_id": 1, "supplier_name": "S"}])
    assert suppliers.supplier_lead_time_trend(o, s).collect()[0].avg_change_vs_prior_po == want


def test_turnover_is_sum_over_average(spark):
    p = products(spark, [{"sku": s, "category_id": 1, "manufacturing_costs": D("2"), "annual_units_sold": 100,
                          "starting_stock": 10} for s in "ab"])
    c = table(spark, "categories", [{"category_id": 1, "category_name": "x"}])
    assert catalog.category_turnover(p, c).collect()[0].turnover_ratio == D("20.00")


def test_month_change_subtracts_rounded_rates(spark):
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 4)
    rows = [{"sku": "A", "week_start_date": jan, "stockout_flag": f} for f in (1, 0, 0)]
    rows += [{"sku": "A", "week_start_date": mar, "stockout_flag": f} for f in (1, 1, 0)]
    got = [(r.stockout_rate_pct, r.change_vs_prior_month)
           for r in stockouts.monthly_stockout_change(sales(spark, rows)).orderBy("month").collect()]
    assert got == [(D("33.3"), None), (D("66.7"), D("33.4"))]


def test_ledger_recurrence(spark):
    p = products(spark, [{"sku": "A", "starting_stock": 5}])
    s = sales(spark, [{"sku": "A", "week_start_date": MONDAY + dt.timedelta(weeks=i), "qty_demanded": d}
                      for i, d in enumerate([3, 4, 2, 1])])
    o = orders(spark, [{"sku": "A", "received_date": MONDAY + dt.timedelta(weeks=3, days=2), "qty_ordered": 10}])
    led = replenishment.inventory_ledger(p, s, o, weeks=4).orderBy("week_start_date").collect()
    assert [r.qty_fulfilled for r in led] == [3, 2, 0, 1]
    assert [r.ending_stock for r in led] == [2, 0, 0, 9]
    assert [r.stockout_flag for r in led] == [0, 1, 1, 0]


def test_global_positions_equal_plain_window(spark):
    rows = [(f"s{i:03d}", None if i % 7 == 0 else float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "sku string, v double")
    keys = [SortKey("v", ascending=False, nulls_first=True), SortKey("sku")]
    got = {r.sku: (r._pos, r._running) for r in global_positions(df, keys, value="v", rows_per_bucket=9).collect()}
    w = Window.orderBy(F.col("v").desc_nulls_first(), "sku")
    plain = df.select("sku", F.row_number().over(w).alias("p"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("r"))
    want = {r.sku: (r.p, r.r) for r in plain.collect()}
    assert got == want
