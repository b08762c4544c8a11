"""Held-out quality of the forecasts and classifiers, and the fixed point of
the demand segments, on the delivered tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stocklens.functions.versions import current_versions
from stocklens.operators import forecasting as fc
from stocklens.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, roots):
    if request.param not in roots:
        pytest.skip("tables not found")
    return Tables(spark, roots[request.param])


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(
        df.withColumn(label, F.col(label).cast("double"))
    )


def test_lead_time_forecast_beats_promise(tables):
    po = tables.purchase_orders
    test = fc._labelled_orders(po).where(F.col("order_date") >= F.lit(fc.QUARTER_START))
    pred = fc.lead_time_forecast(po)
    assert pred.count() == test.count()
    r = pred.join(test, "po_id").agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_lead_time_days"))).alias("m"),
        F.avg(F.abs(F.col("promised_lead_time_days") - F.col("actual_lead_time_days"))).alias("b"),
        F.min("predicted_days").alias("lo"),
    ).first()
    assert r.lo >= 0 and r.m <= 0.9 * r.b


def test_late_delivery_auc(tables):
    po = tables.purchase_orders
    test = fc._labelled_orders(po).where(F.col("order_date") >= F.lit(fc.QUARTER_START)).withColumn(
        "late", F.col("actual_lead_time_days") > F.col("promised_lead_time_days"))
    p = fc.late_delivery_classifier(po).join(test, "po_id")
    assert p.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    assert _auc(p, "late_probability", "late") >= 0.65


def test_weekly_demand_forecast_beats_mean(tables, spark):
    s, p = tables.sales_orders, tables.products
    cur = current_versions(s, "so_id").where(F.col("week_start_date").isNotNull())
    train = cur.where(F.col("week_start_date") < F.lit(fc.TEST_WEEKS_START))
    actual = cur.where(F.col("week_start_date") >= F.lit(fc.TEST_WEEKS_START)).groupBy("sku", "week_start_date").agg(
        F.coalesce(F.sum("qty_demanded"), F.lit(0)).alias("a"))
    weeks = train.select("week_start_date").distinct().count()
    mean = train.groupBy("sku").agg((F.coalesce(F.sum("qty_demanded"), F.lit(0)) / weeks).alias("base"))
    f = fc.weekly_demand_forecast(s, p)
    j = f.join(actual, ["sku", "week_start_date"], "left").fillna(0, subset=["a"]).join(mean, "sku")
    r = j.agg(F.sum(F.abs(F.col("forecast") - F.col("a"))).alias("e"), F.sum(F.abs(F.col("base") - F.col("a"))).alias("b"),
              F.min("forecast").alias("lo")).first()
    assert r.lo >= 0 and r.e <= 0.95 * r.b


def test_stockout_classifier_auc(tables):
    s = tables.sales_orders
    test = current_versions(s, "so_id").where(
        (F.col("week_start_date") >= F.lit(fc.TEST_WEEKS_START)) & F.col("stockout_flag").isin(0, 1))
    p = fc.stockout_risk_classifier(s)
    assert p.count() == test.count()
    assert _auc(p.join(test, "so_id"), "stockout_probability", "stockout_flag") >= 0.70


def test_segments_are_a_fixed_point(tables):
    s = tables.sales_orders
    seg = {r.sku: (r.segment, r.distance) for r in fc.sku_demand_segments(s).collect()}
    prof = {r.sku: r.profile for r in fc.demand_profiles(s).collect()}
    assert seg.keys() == prof.keys()
    members = {}
    for sku, (g, _) in seg.items():
        members.setdefault(g, []).append(prof[sku])
    centres = {g: [sum(v) / len(ps) for v in zip(*ps)] for g, ps in members.items()}
    assert set(centres) <= set(range(6))
    for sku, (g, dist) in seg.items():
        d = {h: math.dist(prof[sku], c) for h, c in centres.items()}
        best = min(d.values())
        assert d[g] <= best + 1e-9
        assert dist == pytest.approx(d[g], abs=1e-9)


def test_centres_settle_in_few_passes(spark):
    rng = np.random.default_rng(4)
    x = rng.random((3000, 8))
    start = x[:6] / 10 + 0.4

    def nearest(c):
        return ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)

    means, rounds = start, 0
    while rounds == 0 or (nearest(means) != nearest(before)).any():
        before, rounds = means, rounds + 1
        means = np.stack([x[nearest(before) == j].mean(axis=0) for j in range(6)])
    profiles = spark.createDataFrame([(f"S{i}", row.tolist()) for i, row in enumerate(x)], "sku string, profile array<double>").persist()
    spark.sparkContext.setJobGroup("settle", "settle")
    found = fc.settled_centres(profiles, start)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("settle"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert np.allclose(found, np.stack([x[nearest(found) == j].mean(axis=0) for j in range(6)]), atol=1e-11)
    assert rounds > 40 and jobs < rounds


def test_policy_tuning_meets_target_when_it_says_so(tables):
    t = fc.reorder_policy_tuning(tables.sales_orders, tables.purchase_orders)
    rows = t.collect()
    assert rows
    for r in rows:
        assert r.safety_factor in fc.CANDIDATE_FACTORS
        assert r.target_met == (r.service_level >= 0.95)
