"""Lead-time estimates, late deliveries and safety factors on made-up orders."""

from __future__ import annotations

import datetime as dt

import pytest

from stocklens.operators import forecasting, suppliers
from stocklens.plans import analyses
from stocklens.sources.tables import Tables, ddl

LOADED = dt.datetime(2024, 12, 30)


def _order(po_id, day, promised, actual, sku="SKU1"):
    return (po_id, sku, 1, day, promised, actual, None, 1, LOADED)


def test_estimated_quantiles_are_the_nearest_observed_values(spark, roots):
    root = roots["odd"] if "odd" in roots else roots["sf0.01"]
    values: dict = {}
    for r in Tables(spark, root).purchase_orders.where("actual_lead_time_days IS NOT NULL").collect():
        values.setdefault(r.supplier_id, []).append(r.actual_lead_time_days)
    got = {r.supplier_id: r for r in analyses.approx_lead_time_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for supplier, own in values.items():
        away = lambda v, q: abs(100 * sum(x <= v for x in own) - q * len(own))
        assert got[supplier].orders == len(own)
        for name, q in (("p50_days", 50), ("p90_days", 90), ("p99_days", 99)):
            assert got[supplier][name] in own
            assert away(got[supplier][name], q) == min(away(v, q) for v in own)


@pytest.mark.parametrize("n_training", [0, 2, 40])
def test_late_probability_with_equal_promises_or_few_orders(spark, n_training):
    rows = [_order(i, dt.date(2024, 3, 1), 10, 5 if i % 2 else 15) for i in range(n_training)]
    rows += [_order(1000, dt.date(2024, 11, 1), 10, 12)]
    got = forecasting.late_delivery_classifier(spark.createDataFrame(rows, ddl("purchase_orders"))).collect()
    assert [r.po_id for r in got] == [1000]
    assert 0.4 < got[0].late_probability < 0.6


def test_safety_factor_covers_long_lead_times(spark):
    start = dt.date(2024, 1, 1)
    demand = [10 if week < 26 else 30 for week in range(52)]
    sales = [(i, "SKU1", start + dt.timedelta(weeks=i), d, d, 0, 5, LOADED) for i, d in enumerate(demand)]
    orders = [_order(1, start, 140, 140)]
    row = forecasting.reorder_policy_tuning(
        spark.createDataFrame(sales, ddl("sales_orders")), spark.createDataFrame(orders, ddl("purchase_orders"))
    ).first()
    needs = [sum(demand[i : i + 20]) for i in range(33)]
    point = row.avg_weekly_demand * 20 + row.safety_factor * row.demand_stddev * 20**0.5
    assert row.service_level == pytest.approx(sum(n <= point for n in needs) / len(needs))
    assert row.service_level < 1
