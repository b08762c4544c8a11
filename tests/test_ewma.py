"""Smoothed lead times against a plain sequential loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stocklens.operators import suppliers
from stocklens.plans import analyses
from stocklens.sources.tables import ddl


def _loop(rows, alpha=0.3):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r["supplier_id"], []).append(r)
    for sid, rs in by.items():
        rs.sort(key=lambda r: (r["order_date"] is None, r["order_date"] or dt.date.min, r["po_id"]))
        s = None
        for r in rs:
            a = r["actual_lead_time_days"]
            s = a if s is None else alpha * a + (1 - alpha) * s
            out[r["po_id"]] = s
    return out


@pytest.mark.parametrize("alpha", [0.05, 0.3, 0.6, 0.99])
def test_matches_loop_across_blocks(spark, monkeypatch, alpha):
    # Blocks no longer than the weights reach force many of them per supplier.
    monkeypatch.setattr(suppliers, "LARGEST_SCALE", 1e10)
    rnd = random.Random(3)
    rows = []
    start = dt.date(2024, 1, 1)
    ts = dt.datetime(2024, 1, 1)
    for po in range(1, 3001):
        sid = 1 if po % 3 else rnd.choice([2, 3])  # one supplier holds most orders
        day = start + dt.timedelta(days=rnd.randrange(0, 30))
        rows.append((po, "SKU1", sid, day, 10, rnd.randrange(-3, 40), None, 5, ts))
    df = spark.createDataFrame(rows, ddl("purchase_orders"))
    got = {r.po_id: r.smoothed_days for r in suppliers.supplier_lead_time_ewma(df, alpha).collect()}
    want = _loop([dict(zip(["po_id", "sku", "supplier_id", "order_date", "p", "actual_lead_time_days"], r[:6]))
                  for r in rows], alpha)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)


def test_matches_loop_on_delivered_tables(spark, roots):
    root = roots["odd"] if "odd" in roots else roots["sf0.01"]
    from stocklens.functions.versions import current_versions
    from stocklens.sources.tables import Tables

    cur = current_versions(Tables(spark, root).purchase_orders, "po_id").where(
        "supplier_id IS NOT NULL AND actual_lead_time_days IS NOT NULL"
    )
    want = _loop([r.asDict() for r in cur.collect()])
    got = {r.po_id: r.smoothed_days for r in analyses.supplier_lead_time_ewma(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)
