"""Weekly demand per SKU: volatility, week-over-week change and anomalies.

Sales rows first collapse to one value per SKU and week, so every later
step works on at most one row per SKU and calendar week however many rows
a single SKU reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import round_ratio
from stocklens.functions.sqltext import ratio as _r


def weekly_demand(sales: DataFrame) -> DataFrame:
    """``sku``, ``week_start_date`` and ``demand`` (sum of non-null demand
    of its rows that week, 0 when none is known) for weeks with rows."""
    return (
        sales.where(F.col("week_start_date").isNotNull())
        .groupBy("sku", "week_start_date")
        .agg(F.coalesce(F.sum(F.col("qty_demanded").cast("bigint")), F.lit(0)).alias("demand"))
    )


def demand_volatility(sales: DataFrame) -> DataFrame:
    """Per SKU: weeks with rows, mean and sample deviation of weekly demand,
    and their ratio (coefficient of variation)."""
    w = weekly_demand(sales)
    g = w.groupBy("sku").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(F.col("demand").cast("double")).alias("mean_demand"),
        F.stddev_samp(F.col("demand").cast("double")).alias("stddev_demand"),
    )
    return g.select(
        "sku", "weeks", "mean_demand", "stddev_demand",
        F.when(F.col("mean_demand") != 0, F.col("stddev_demand") / F.col("mean_demand")).alias("cv"),
    )


def week_over_week_demand_change(sales: DataFrame) -> DataFrame:
    """Per SKU and week: demand, demand of the calendar week before, and the
    change in units and percent."""
    w = weekly_demand(sales)
    prior = w.select(
        F.col("sku").alias("_p_sku"),
        F.date_add("week_start_date", 7).alias("_p_week"),
        F.col("demand").alias("prior_demand"),
    )
    cond = F.col("sku").eqNullSafe(F.col("_p_sku")) & (F.col("week_start_date") == F.col("_p_week"))
    j = w.join(prior, cond, "left").drop("_p_sku", "_p_week")
    change = F.col("demand") - F.col("prior_demand")
    return j.select(
        "sku", "week_start_date", "demand", "prior_demand",
        change.alias("change"),
        round_ratio(change * F.lit(100), F.col("prior_demand"), 1, "decimal(20,1)").alias("change_pct"),
    )


def demand_anomaly_weeks(sales: DataFrame, threshold: float = 5.0) -> DataFrame:
    """SKU-weeks whose demand lies more than ``threshold`` robust units from
    the SKU's median week: |d - median| / (1.4826 * MAD).

    Medians are exact; each SKU has at most one value per calendar week, so
    the values a median needs per SKU are bounded by the calendar.
    """
    w = weekly_demand(sales)
    med = w.groupBy("sku").agg(F.percentile(F.col("demand").cast("double"), 0.5).alias("median_demand"))
    j = w.join(med, "sku").withColumn("_dev", F.abs(F.col("demand") - F.col("median_demand")))
    mad = j.groupBy("sku").agg(F.percentile("_dev", 0.5).alias("_mad"))
    s = j.join(mad, "sku").where(F.col("_mad") > 0).withColumn(
        "score", F.col("_dev") / (F.lit(1.4826) * F.col("_mad"))
    )
    return s.where(F.col("score") > threshold).select(
        "sku", "week_start_date", "demand", "median_demand", "score"
    )


# DuckDB statements over the raw tables stating what each job returns.
_WEEKLY = """wk AS (SELECT sku, week_start_date::DATE AS week_start_date,
  coalesce(sum(qty_demanded), 0)::BIGINT AS demand
  FROM sales_orders WHERE week_start_date IS NOT NULL GROUP BY 1, 2)"""

DEMAND_VOLATILITY_SQL = f"""WITH {_WEEKLY}
SELECT sku, count(*) AS weeks, avg(demand::DOUBLE) AS mean_demand, stddev_samp(demand::DOUBLE) AS stddev_demand,
  CASE WHEN avg(demand) <> 0 THEN stddev_samp(demand::DOUBLE) / avg(demand::DOUBLE) END AS cv
FROM wk GROUP BY sku"""

WEEK_OVER_WEEK_DEMAND_CHANGE_SQL = f"""WITH {_WEEKLY}
SELECT a.sku, a.week_start_date, a.demand, b.demand AS prior_demand, a.demand - b.demand AS change,
  {_r("(a.demand - b.demand) * 100", "b.demand", 1, "DECIMAL(20,1)")} AS change_pct
FROM wk a LEFT JOIN wk b ON a.sku IS NOT DISTINCT FROM b.sku AND b.week_start_date = a.week_start_date - 7"""

DEMAND_ANOMALY_WEEKS_SQL = f"""WITH {_WEEKLY},
m AS (SELECT sku, median(demand::DOUBLE) AS med FROM wk GROUP BY sku),
j AS (SELECT wk.*, m.med, abs(wk.demand - m.med) AS dev FROM wk JOIN m ON wk.sku = m.sku),
mad AS (SELECT sku, median(dev) AS mad FROM j GROUP BY sku)
SELECT j.sku, j.week_start_date, j.demand, j.med AS median_demand, j.dev / (1.4826 * mad.mad) AS score
FROM j JOIN mad ON j.sku = mad.sku WHERE mad.mad > 0 AND j.dev / (1.4826 * mad.mad) > 5"""
