"""What goes with stockouts: demand swings, supplier timing, product quality."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import sample_stddev
from stocklens.operators.replenishment import sku_lead_time_summary
from stocklens.operators.stockouts import sku_sales_summary

DRIVERS = ("demand_variation", "lead_time", "lead_time_spread", "defect_rate")
#: A fit counts as unique if the least eigenvalue of the drivers' correlations is above this.
LEAST_EIGENVALUE = 1e-10


def driver_figures(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """``rate`` (share of a product's sales rows with a stockout) and the four
    ``DRIVERS`` of every product that has them all."""
    demand_sd = sample_stddev(F.col("demand_n"), F.col("demand_sum"), F.col("demand_sq"))
    demand = sku_sales_summary(sales).select(
        "sku", (F.col("flagged_rows") / F.col("rows")).alias("rate"), F.when(F.col("demand_sum") != 0, demand_sd * F.col("demand_n") / F.col("demand_sum")).alias("demand_variation")
    )
    lead_sd = sample_stddev(F.col("lt_n"), F.col("lt_sum"), F.col("lt_sq"))
    lead_time = sku_lead_time_summary(purchase_orders).select(
        "sku", F.when(F.col("lt_n") > 0, F.col("lt_sum") / F.nullif(F.col("lt_n"), F.lit(0))).alias("lead_time"), lead_sd.alias("lead_time_spread")
    )
    quality = products.select("sku", F.col("defect_rate_pct").cast("double").alias("defect_rate"))
    return quality.join(demand, "sku").join(lead_time, "sku").dropna(subset=["rate", *DRIVERS]).select("sku", "rate", *DRIVERS)


def stockout_drivers(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """One row per driver: products counted, ``correlation`` with the stockout
    rate, and ``effect``, its coefficient in the least-squares fit of the rate
    on all drivers together, in sample deviations.

    With variables in units of their deviations, the fit depends only on how
    they correlate. So one pass over all products gives ten correlations, and
    what is left is an equation with four unknowns. A correlation is null if
    either side doesn't vary; all effects are if any variable doesn't, or if
    drivers depend on each other, so that the fit isn't unique.
    """
    names = ["rate", *DRIVERS]
    pairs = list(combinations(names, 2))
    figures = driver_figures(products, sales, purchase_orders)
    found = figures.agg(
        F.count("*").alias("skus"), *[(F.min(n) < F.max(n)).alias(n) for n in names], *[F.stddev_pop(n).alias(f"{n}~") for n in names], *[F.covar_pop(a, b).alias(f"{a}~{b}") for a, b in pairs]
    ).first()
    varies = {n: bool(found[n]) for n in names}
    correlation = {(a, b): found[f"{a}~{b}"] / (found[f"{a}~"] * found[f"{b}~"]) if varies[a] and varies[b] else None for a, b in pairs}
    effects = [None] * len(DRIVERS)
    if all(varies.values()):
        among = np.eye(len(DRIVERS))
        for (i, a), (j, b) in combinations(enumerate(DRIVERS), 2):
            among[i, j] = among[j, i] = correlation[a, b]
        if np.linalg.eigvalsh(among)[0] > LEAST_EIGENVALUE:
            effects = np.linalg.solve(among, [correlation["rate", d] for d in DRIVERS]).tolist()
    rows = [(d, found.skus, correlation["rate", d], effect) for d, effect in zip(DRIVERS, effects, strict=True)]
    return products.sparkSession.createDataFrame(rows, "driver string, skus bigint, correlation double, effect double")
