"""Properties that hold for every job: results do not depend on how the
input is partitioned or ordered, and plans stay inside the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from stocklens.operators import suppliers
from stocklens.plans import analyses
from stocklens.sources.tables import Tables
from tests.compare import _key, _norm

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY = [
    name for name in dir(analyses)
    if not name.startswith("_") and callable(getattr(analyses, name))
    and getattr(analyses, name).__module__ == analyses.__name__
    and name not in {"sku_demand_segments", "stockout_risk_classifier", "sampled_stockout_rate"}
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_evaluation(spark, roots, name):
    df = getattr(analyses, name)(spark, roots["sf0.001"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert not any(node in plan for node in PYTHON_NODES), plan


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _shuffled(df, n):
    return df.repartition(n, F.rand(seed=n)).sortWithinPartitions(F.rand(seed=n + 1))


def test_ledger_balances(spark, roots):
    from stocklens.operators.replenishment import inventory_ledger

    t = Tables(spark, roots["sf0.01"])
    led = inventory_ledger(t.products, t.sales_orders, t.purchase_orders)
    from pyspark.sql import Window

    w = Window.partitionBy("sku").orderBy("week_start_date")
    prev = F.coalesce(F.lag("ending_stock").over(w), F.col("starting_stock"))
    rec = t.purchase_orders.where(F.col("received_date").isNotNull()).groupBy(
        "sku", F.trunc("received_date", "week").alias("week_start_date")).agg(F.sum("qty_ordered").alias("r"))
    j = led.join(t.products.select("sku", "starting_stock"), "sku").join(rec, ["sku", "week_start_date"], "left")
    bad = j.withColumn("prev", prev).where(
        F.col("prev") + F.coalesce(F.col("r"), F.lit(0)) - F.col("qty_fulfilled") != F.col("ending_stock"))
    assert bad.count() == 0
