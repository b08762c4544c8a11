"""Forecasts, classifiers, demand segments and safety-factor tuning.

Each model learns only from the training period, through Spark aggregates
and windows over per-supplier or per-SKU-week tables (at most one row per
SKU and calendar week), so feature building never gathers a large group in
one task. Fitted parts are per-supplier or per-SKU statistics, a logistic
regression (``pyspark.ml``) or k-means centres (a bounded 6 x 52 array).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.lineage import checkpointed
from stocklens.functions.numeric import sample_stddev
from stocklens.functions.ordering import null_safe_join
from stocklens.functions.versions import current_versions

QUARTER_START = dt.date(2024, 10, 1)
TEST_WEEKS_START = dt.date(2024, 11, 4)
YEAR_START = dt.date(2024, 1, 1)
WEEKS = 52


# Purchase orders -----------------------------------------------------------

def _labelled_orders(purchase_orders: DataFrame) -> DataFrame:
    return current_versions(purchase_orders, "po_id").where(
        F.col("promised_lead_time_days").isNotNull() & F.col("actual_lead_time_days").isNotNull()
    )


def _split(df: DataFrame, split: dt.date) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col("order_date") < F.lit(split)), df.where(F.col("order_date") >= F.lit(split))


def lead_time_forecast(purchase_orders: DataFrame, split: dt.date = QUARTER_START,
                       recent_days: int = 61) -> DataFrame:
    """Predicted actual lead time of orders placed from ``split``: the
    promise plus the supplier's median delay against its promises over the
    last ``recent_days`` of training (suppliers drift), falling back to its
    median over all training orders, then to the median of all suppliers.
    Medians come from a mergeable quantile sketch."""
    train, test = _split(_labelled_orders(purchase_orders), split)
    delay = (F.col("actual_lead_time_days") - F.col("promised_lead_time_days")).cast("double")
    recent = F.col("order_date") >= F.date_sub(F.lit(split), recent_days)
    per = train.groupBy("supplier_id").agg(
        F.percentile_approx(delay, 0.5, 10000).alias("_all"),
        F.percentile_approx(F.when(recent, delay), 0.5, 10000).alias("_recent"),
    )
    overall = train.agg(F.percentile_approx(delay, 0.5, 10000).alias("_global")).withColumn("_one", F.lit(1))
    j = test.join(per, test["supplier_id"].eqNullSafe(per["supplier_id"]), "left").drop(per["supplier_id"])
    j = j.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one")
    shift = F.coalesce(F.col("_recent"), F.col("_all"), F.col("_global"), F.lit(0.0))
    return j.select(
        "po_id",
        F.greatest(F.col("promised_lead_time_days") + shift, F.lit(0.0)).cast("double").alias("predicted_days"),
    )


def late_delivery_classifier(purchase_orders: DataFrame, split: dt.date = QUARTER_START) -> DataFrame:
    """Probability that an order placed from ``split`` arrives later than
    promised. Per supplier, training orders give a least-squares line of
    actual on promised lead time and its residual spread; the probability
    is a normal tail of the predicted delay over half a day, through the
    logistic approximation of the normal distribution."""
    train, test = _split(_labelled_orders(purchase_orders), split)
    x = F.col("promised_lead_time_days").cast("double")
    y = F.col("actual_lead_time_days").cast("double")

    def fit(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a"),
            F.regr_syy(y, x).alias("_syy"), F.regr_sxy(y, x).alias("_sxy"), F.regr_count(y, x).alias("_n"),
            F.avg(y - x).alias("_gap"), F.stddev(y - x).alias("_gap_sd"),
        ).withColumn(
            "_sd", F.sqrt(F.greatest((F.col("_syy") - F.col("_b") * F.col("_sxy")) / (F.col("_n") - 2), F.lit(1e-6)))
        ).where(F.col("_n") >= 3).select(
            *keys,
            # Where all promises are alike there is no line: the mean delay and its spread say it all.
            F.coalesce("_a", "_gap").alias("_a"), F.coalesce("_b", F.lit(1.0)).alias("_b"),
            F.when(F.col("_b").isNull(), F.greatest("_gap_sd", F.lit(1e-3))).otherwise(F.col("_sd")).alias("_sd"),
        )

    per = fit(train, "supplier_id")
    overall = fit(train.withColumn("_one", F.lit(1)), "_one").select(
        "_one", *[F.col(c).alias(f"{c}_g") for c in ("_a", "_b", "_sd")]
    )
    j = test.join(per, test["supplier_id"].eqNullSafe(per["supplier_id"]), "left").drop(per["supplier_id"])
    j = j.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one", "left")
    a = F.coalesce(F.col("_a"), F.col("_a_g"))
    b = F.coalesce(F.col("_b"), F.col("_b_g"))
    sd = F.coalesce(F.col("_sd"), F.col("_sd_g"))
    # With under three training orders in all, nothing is known: even odds.
    z = F.coalesce((a + (b - 1) * x - F.lit(0.5)) / sd, F.lit(0.0))
    return j.select("po_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-1.702) * z))).alias("late_probability"))


# Weekly demand --------------------------------------------------------------

def _mondays(start: dt.date = YEAR_START, weeks: int = WEEKS) -> Column:
    end = start + dt.timedelta(weeks=weeks - 1)
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 7 DAYS")))


def weekly_demand_forecast(sales: DataFrame, products: DataFrame, split: dt.date = TEST_WEEKS_START,
                           test_weeks: int = 8, half_life: float = 8.0) -> DataFrame:
    """Forecast of each product's demand in the ``test_weeks`` weeks from
    ``split``: the weighted median of all its weeks before, weeks without rows
    counting as zero demand. A week weighs half as much as one ``half_life``
    weeks later. The median is robust to the spikes that inflate a mean. Each
    SKU has one value per calendar week, so the exact median is cheap."""
    cur = current_versions(sales, "so_id").where(F.col("week_start_date").isNotNull())
    history_weeks = (split - YEAR_START).days // 7
    train = cur.where(F.col("week_start_date") < F.lit(split))
    skus = train.select("sku").distinct().join(products.select("sku"), "sku")
    recent = train.groupBy("sku", "week_start_date").agg(
        F.coalesce(F.sum(F.col("qty_demanded").cast("bigint")), F.lit(0)).alias("_d")
    )
    grid = skus.select("sku", _mondays(YEAR_START, history_weeks).alias("week_start_date"))
    filled = grid.join(recent, ["sku", "week_start_date"], "left").fillna(0, subset=["_d"])
    age = F.datediff(F.lit(split), F.col("week_start_date")) / 7 - 1
    weight = F.ceil(F.lit(1000.0) * F.pow(F.lit(0.5), age / half_life))
    level = filled.withColumn("_w", weight).groupBy("sku").agg(F.percentile(F.col("_d").cast("double"), 0.5, F.col("_w")).alias("forecast"))
    return level.select("sku", _mondays(split, test_weeks).alias("week_start_date"),
                        F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"))


def _sku_week_history(rows: DataFrame) -> DataFrame:
    """Per SKU and week with rows, features from that SKU's earlier weeks
    only: last week's stockout share and ending stock, the mean demand of
    the four weeks before, and the stockout share of all earlier weeks."""
    wk = rows.groupBy("sku", "week_start_date").agg(
        F.avg(F.col("stockout_flag").cast("double")).alias("_fr"),
        F.sum(F.col("ending_stock").cast("double")).alias("_es"),
        F.sum(F.col("qty_demanded").cast("double")).alias("_d"),
    )
    w = Window.partitionBy("sku").orderBy("week_start_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last4 = w.rowsBetween(-4, -1)
    f = wk.select(
        "sku", "week_start_date",
        F.lag("_fr").over(w).alias("prev_rate"),
        F.lag("_es").over(w).alias("prev_stock"),
        F.avg("_d").over(last4).alias("recent_demand"),
        F.avg("_fr").over(before).alias("hist_rate"),
    )
    cover = F.least(F.coalesce(F.col("prev_stock") / F.when(F.col("recent_demand") > 0, F.col("recent_demand")),
                               F.lit(10.0)), F.lit(10.0))
    return f.select(
        "sku", "week_start_date",
        F.coalesce(F.col("prev_rate"), F.lit(0.0)).alias("prev_rate"),
        F.coalesce(F.col("hist_rate"), F.lit(0.0)).alias("hist_rate"),
        cover.alias("cover"),
        F.log1p(F.greatest(F.coalesce(F.col("prev_stock"), F.lit(0.0)), F.lit(0.0))).alias("log_stock"),
        F.log1p(F.greatest(F.coalesce(F.col("recent_demand"), F.lit(0.0)), F.lit(0.0))).alias("log_demand"),
        F.col("prev_rate").isNull().cast("double").alias("first_week"),
    )


STOCKOUT_FEATURES = ["prev_rate", "hist_rate", "cover", "log_stock", "log_demand", "first_week"]


def stockout_risk_classifier(sales: DataFrame, split: dt.date = TEST_WEEKS_START) -> DataFrame:
    """Probability of stockout for each current sales record from week
    ``split`` on, from a logistic regression fitted on earlier weeks. The
    features of a record come from its SKU's earlier weeks only, never from
    the record's own flag, fulfilled quantity or ending stock."""
    rows = current_versions(sales, "so_id").where(
        F.col("week_start_date").isNotNull() & F.col("stockout_flag").isin(0, 1)
    )
    feats = null_safe_join(rows.select("so_id", "sku", "week_start_date", "stockout_flag"),
                            _sku_week_history(rows), ["sku", "week_start_date"])
    vec = VectorAssembler(inputCols=STOCKOUT_FEATURES, outputCol="features")
    train = vec.transform(feats.where(F.col("week_start_date") < F.lit(split))).withColumn(
        "label", F.col("stockout_flag").cast("double"))
    # The optimizer passes over the training rows once per iteration.
    train = train.select("features", "label").persist()
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(train)
    train.unpersist()
    test = vec.transform(feats.where(F.col("week_start_date") >= F.lit(split)))
    return model.transform(test).select("so_id", vector_to_array("probability")[1].alias("stockout_probability"))


# Demand shape segments -----------------------------------------------------

def demand_profiles(sales: DataFrame, start: dt.date = YEAR_START, weeks: int = WEEKS) -> DataFrame:
    """Per SKU: ``profile``, its demand in each of the ``weeks`` Mondays from
    ``start`` divided by its total over them; SKUs with no demand there are
    left out. Each SKU has at most ``weeks`` values."""
    idx = F.call_function("div", F.datediff("week_start_date", F.lit(start)), F.lit(7))
    per = sales.where(F.col("week_start_date").isNotNull()).withColumn("_i", idx).where(
        (F.col("_i") >= 0) & (F.col("_i") < weeks) & (F.dayofweek("week_start_date") == 2)
    ).groupBy("sku", "_i").agg(F.coalesce(F.sum(F.col("qty_demanded").cast("double")), F.lit(0.0)).alias("_d"))
    g = per.groupBy("sku").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_d"))).alias("_m"), F.sum("_d").alias("_t")
    ).where(F.col("_t") > 0)
    profile = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)),
                          lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)) / F.col("_t"))
    return g.select("sku", profile.alias("profile"))


#: Most profiles that are looked at apart from the others at once, for the SKUs
#: near the border of two segments and for the first rounds (40 MB).
APART = 100_000
#: Centres that move by less have settled; the mean of a segment is no more exact.
SETTLED = 1e-12


def _to_centres(profiles: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per profile the nearest centre (ties to the lower id), the distance to
    it, and how much farther the next one is."""
    d = np.sqrt(np.stack([((profiles - c) ** 2).sum(axis=1) for c in centres], axis=1))
    nearest = d.argmin(axis=1)
    two = np.partition(d, 1, axis=1) if len(centres) > 1 else np.column_stack([d, np.full(len(d), np.inf)])
    return nearest, two[:, 0], two[:, 1] - two[:, 0]


def _assign(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """``profiles`` with ``segment``, ``distance`` and ``margin`` by the centres."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _to_centres(batch["profile"].flatten().to_numpy().reshape(-1, centres.shape[1]), centres)
            yield pa.RecordBatch.from_arrays(
                [batch["sku"], batch["profile"], pa.array(found[0], pa.int32()), *map(pa.array, found[1:])],
                names=["sku", "profile", "segment", "distance", "margin"])

    return profiles.select("sku", "profile").mapInArrow(assign, "sku string, profile array<double>, segment int, distance double, margin double")


def _totals(profiles: np.ndarray, segments: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.stack([profiles[segments == j].sum(axis=0) for j in range(k)]), np.bincount(segments, minlength=k)


def _means(sums: np.ndarray, counts: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """The mean of each segment; one without members keeps its centre."""
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], previous)


def _array(rows: DataFrame) -> np.ndarray:
    return np.array([r.profile for r in rows.select("profile").collect()])


def settled_centres(profiles: DataFrame, centres: np.ndarray, apart: int = APART) -> np.ndarray:
    """``centres`` after as many Lloyd rounds as it takes until each is the mean
    of the profiles nearest to it.

    Late rounds move only a few SKUs, but there can be hundreds. A SKU stays in
    its segment as long as no centre has moved by half its margin, so after a
    pass over all profiles only those with the least margins are assigned anew,
    until the centres have moved too far for that or have settled. If they are
    still far off after the first pass, some of the profiles first show where
    they are heading. All profiles decide in the end: the last pass finds every
    centre in its place.
    """
    k, weeks = centres.shape
    n = profiles.count()
    share = min(apart / max(n, 1), 0.05)
    first = True
    while True:
        assigned = _assign(profiles, centres)
        rows = assigned.groupBy("segment").agg(
            F.count("*").alias("n"), F.percentile_approx("margin", share, 10000).alias("margin"), F.array(*[F.sum(F.col("profile")[i]) for i in range(weeks)]).alias("sums")
        ).collect()
        sums, counts = np.zeros((k, weeks)), np.zeros(k, dtype=np.int64)
        for r in rows:
            sums[r.segment], counts[r.segment] = r.sums, r.n
        start, centres = centres, _means(sums, counts, centres)
        if np.abs(centres - start).max() <= SETTLED:
            return start
        margin = min(r.margin for r in rows)
        within = lambda now: 2 * np.sqrt(((now - start) ** 2).sum(axis=1)).max() < margin
        if within(centres):
            border = assigned.where(F.col("margin") <= margin).select("profile", "segment").collect()
            near = np.array([r.profile for r in border])
            own, members = _totals(near, np.array([r.segment for r in border]), k)
            sums, counts = sums - own, counts - members
            moved = np.inf
            while moved > SETTLED and within(centres):
                own, members = _totals(near, _to_centres(near, centres)[0], k)
                before, centres = centres, _means(sums + own, counts + members, centres)
                moved = np.abs(centres - before).max()
        if first and not within(centres):
            some = _array(profiles.orderBy(F.xxhash64("sku")).limit(min(apart, n // 2)))
            moved = np.inf if len(some) else 0
            while moved > SETTLED:
                before, centres = centres, _means(*_totals(some, _to_centres(some, centres)[0], k), centres)
                moved = np.abs(centres - before).max()
        first = False


def sku_demand_segments(sales: DataFrame, k: int = 6, seed: int = 5) -> DataFrame:
    """Six segments of SKUs by the shape of their weekly demand: k-means on
    the normalised 52-week profiles, refined with Lloyd rounds until no SKU
    changes segment, so every SKU sits with its nearest mean and every mean
    is the mean of its members."""
    profiles = checkpointed(demand_profiles(sales))
    vec = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = settled_centres(profiles, np.array(model.clusterCenters()))
    return _assign(profiles, centres).select("sku", "segment", "distance")


# Safety-factor tuning ------------------------------------------------------

CANDIDATE_FACTORS = (0.0, 0.5, 0.84, 1.0, 1.28, 1.65, 2.05, 2.33, 3.0)


def reorder_policy_tuning(sales: DataFrame, purchase_orders: DataFrame, target: float = 0.95,
                          factors: tuple[float, ...] = CANDIDATE_FACTORS) -> DataFrame:
    """Per SKU, the smallest safety factor z whose reorder point
    d * L + z * s * sqrt(max(L, 1)) (the reorder-point formula) would have
    covered the demand of the following ceil(L) weeks in at least
    ``target`` of the SKU's weeks, replaying its 52 weeks of demand.

    Returns the chosen factor, the service level it reached in the replay,
    the resulting reorder point, and whether the target was met (if no
    candidate meets it, the largest is reported)."""
    demand = sales.where(F.col("week_start_date").isNotNull()).groupBy("sku", "week_start_date").agg(
        F.coalesce(F.sum(F.col("qty_demanded").cast("bigint")), F.lit(0)).alias("_d")
    )
    skus = demand.select("sku").distinct()
    grid = skus.select("sku", _mondays().alias("week_start_date"))
    weekly = grid.join(demand, ["sku", "week_start_date"], "left").fillna(0, subset=["_d"])
    stats = weekly.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"), F.sum("_d").alias("_s"),
                                      F.sum(F.col("_d") * F.col("_d")).alias("_ss"))
    lt = purchase_orders.groupBy("sku").agg(F.avg(F.col("actual_lead_time_days").cast("double")).alias("_lt"))
    params = stats.join(lt, "sku").select(
        "sku",
        (F.col("_s") / F.col("_n")).alias("avg_weekly_demand"),
        F.coalesce(sample_stddev(F.col("_n"), F.col("_s"), F.col("_ss")), F.lit(0.0)).alias("demand_stddev"),
        (F.col("_lt") / 7).alias("lead_time_weeks"),
    ).where(F.col("lead_time_weeks").isNotNull())
    # Demand up to and including each week of the year, so that of any run of
    # weeks is one difference. A lead time over a year is tried on the whole year.
    w = Window.partitionBy("sku").orderBy("week_start_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = weekly.withColumn("_upto", F.sum("_d").over(w)).groupBy("sku").agg(
        F.array_sort(F.collect_list(F.struct("week_start_date", "_upto"))).alias("_weeks")
    )
    h = F.least(F.greatest(F.ceil("lead_time_weeks"), F.lit(1)), F.lit(WEEKS)).cast("int")
    starts = F.sequence(F.lit(1), F.lit(WEEKS) - h + 1)
    windows = upto.join(params, "sku").withColumn("_h", h).select(
        "sku", "avg_weekly_demand", "demand_stddev", "lead_time_weeks", "_weeks", "_h", F.explode(starts).alias("_i")
    ).select(
        "sku", "avg_weekly_demand", "demand_stddev", "lead_time_weeks",
        (F.expr("_weeks[_i + _h - 2]._upto") - F.when(F.col("_i") > 1, F.expr("_weeks[greatest(_i - 2, 0)]._upto")).otherwise(F.lit(0)))
        .cast("double").alias("_need"),
    )
    base = F.col("avg_weekly_demand") * F.col("lead_time_weeks")
    spread = F.col("demand_stddev") * F.sqrt(F.greatest(F.col("lead_time_weeks"), F.lit(1.0)))
    tried = windows.select("*", F.explode(F.array(*[F.lit(float(z)) for z in factors])).alias("safety_factor"))
    service = tried.groupBy("sku", "avg_weekly_demand", "demand_stddev", "lead_time_weeks", "safety_factor").agg(
        F.avg((F.col("_need") <= base + F.col("safety_factor") * spread).cast("double")).alias("service_level")
    )
    met = F.col("service_level") >= target
    # The least of (unmet, factor if met else -factor) is the smallest factor
    # meeting the target, or else the largest factor tried.
    rank = F.struct(
        (~met).alias("_unmet"),
        F.when(met, F.col("safety_factor")).otherwise(-F.col("safety_factor")).alias("_order"),
        F.col("safety_factor"), F.col("service_level"),
    )
    chosen = service.groupBy("sku", "avg_weekly_demand", "demand_stddev", "lead_time_weeks").agg(
        F.min(rank).alias("_pick")
    ).select("sku", "avg_weekly_demand", "demand_stddev", "lead_time_weeks", "_pick.safety_factor",
             "_pick.service_level")
    rop = (F.col("avg_weekly_demand") * F.col("lead_time_weeks")
           + F.col("safety_factor") * F.col("demand_stddev") * F.sqrt(F.greatest(F.col("lead_time_weeks"), F.lit(1.0))))
    return chosen.select(
        "sku", "avg_weekly_demand", "demand_stddev", "lead_time_weeks", "safety_factor", "service_level",
        F.round(rop, 0).cast("decimal(20,0)").alias("reorder_point"),
        (F.col("service_level") >= target).alias("target_met"),
    )
