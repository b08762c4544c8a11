"""Stockout drivers against a plain least-squares fit."""

from __future__ import annotations

import numpy as np
import pytest

from stocklens.operators.drivers import DRIVERS, driver_figures, stockout_drivers
from stocklens.sources.tables import Tables, ddl


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_effects_match_a_fit_on_all_rows(spark, roots, scale):
    if scale not in roots:
        pytest.skip(f"{scale} tables not found")
    t = Tables(spark, roots[scale])
    tables = (t.products, t.sales_orders, t.purchase_orders)
    x = np.array([r[1:] for r in driver_figures(*tables).collect()], float)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    want = np.linalg.lstsq(np.column_stack((z[:, 1:], np.ones(len(z)))), z[:, 0], rcond=None)[0]
    got = stockout_drivers(*tables).collect()
    assert [r.driver for r in got] == list(DRIVERS) and {r.skus for r in got} == {len(x)}
    assert [r.effect for r in got] == pytest.approx(want[:4].tolist(), abs=1e-9)
    assert [r.correlation for r in got] == pytest.approx([np.corrcoef(x[:, 0], x[:, i])[0, 1] for i in range(1, 5)], abs=1e-9)


def tables_of(spark, products: list[tuple]):
    """Products as (defect rate, demands, stockout flags, lead times)."""
    rows = {"products": [], "sales_orders": [], "purchase_orders": []}
    for i, (defects, demands, flags, lead_times) in enumerate(products):
        rows["products"].append((f"P{i}", defects))
        rows["sales_orders"] += [(f"P{i}", d, f) for d, f in zip(demands, flags, strict=True)]
        rows["purchase_orders"] += [(f"P{i}", n) for n in lead_times]
    return (
        spark.createDataFrame(rows["products"], "sku string, defect_rate_pct double"),
        spark.createDataFrame(rows["sales_orders"], "sku string, qty_demanded int, stockout_flag int").selectExpr("*", "0 as qty_fulfilled"),
        spark.createDataFrame(rows["purchase_orders"], "sku string, actual_lead_time_days int"),
    )


def test_no_effects_without_a_unique_fit(spark):
    some = [(float(i), [1, 2 + i], [1, i % 2], [5, 6 + i]) for i in range(4)]
    # Left out: no demand, one lead time, no defect rate.
    out = [(1.0, [0, 0], [1, 1], [5, 6]), (1.0, [1, 2], [1, 1], [5]), (None, [1, 2], [1, 1], [5, 6])]
    got = stockout_drivers(*tables_of(spark, some + out)).collect()
    assert {r.skus for r in got} == {4} and {r.effect for r in got} == {None} and None not in {r.correlation for r in got}
    got = stockout_drivers(*tables_of(spark, [(2.0, *p[1:]) for p in some])).collect()
    assert [r.correlation is None for r in got] == [False, False, False, True]
    empty = [spark.createDataFrame([], ddl(n)) for n in ("products", "sales_orders", "purchase_orders")]
    assert [tuple(r) for r in stockout_drivers(*empty).collect()] == [(d, 0, None, None) for d in DRIVERS]
