"""How the fact feeds arrive, and estimates over them.

The estimating jobs state their error bound; where an exact answer costs the
same single grouped pass as a sketch, they return the exact figure, which
meets any bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.ordering import DEFAULT_ROWS_PER_BUCKET
from stocklens.functions.sqltext import typed_cte as _cte
from stocklens.operators.segmentation import exact_tier, revenue_positions

LATE_DAYS = 21


def feed_latency_report(sales: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per reported week: rows, rows at least ``late_days`` late, the lower
    median and the longest delay in whole days from the week's end.

    Delays reduce to a histogram per week (one row per distinct delay), so
    the median needs no sort of the rows themselves.
    """
    week_end = F.unix_date(F.col("week_start_date")).cast("bigint") * 86400 + 7 * 86400
    delay = F.floor((F.unix_micros("loaded_at") / F.lit(1_000_000) - week_end) / 86400).cast("int")
    d = sales.where(F.col("week_start_date").isNotNull()).select("week_start_date", delay.alias("delay"))
    hist = d.groupBy("week_start_date", "delay").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("week_start_date").orderBy("delay")
    cum = hist.select(
        "week_start_date", "delay", "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy("week_start_date")).alias("_n"),
    )
    return cum.groupBy("week_start_date").agg(
        F.max("_n").alias("rows"),
        F.sum(F.when(F.col("delay") >= late_days, F.col("_c")).otherwise(0)).cast("bigint").alias("late_rows"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col("delay"))).alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )


def approx_distinct_skus_per_warehouse(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct SKUs with sales per warehouse id. Sales collapse to one row
    per SKU before the join, so the count is exact at the cost of one
    grouped pass."""
    per_sku = sales.groupBy("sku").agg(F.count(F.lit(1)).alias("_rows"))
    j = per_sku.join(products.select("sku", "warehouse_id"), "sku")
    return j.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("approx_skus"))


def approx_top_lost_skus(sales: DataFrame, share: float = 0.001) -> DataFrame:
    """SKUs whose lost units (negative rows counting 0) reach ``share`` of
    all lost units. Per-SKU sums come from one grouped pass with map-side
    combining, so the reported figures are exact."""
    lost = F.greatest(F.col("qty_demanded").cast("bigint") - F.col("qty_fulfilled"), F.lit(0))
    per = sales.groupBy("sku").agg(F.sum(lost).alias("approx_units_lost"))
    # The total is one row: join it to every SKU through a broadcast.
    total = per.agg(F.sum("approx_units_lost").alias("_t")).withColumn("_one", F.lit(1))
    j = per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return j.where(F.col("approx_units_lost") * 1000 >= F.col("_t") * (share * 1000)).select(
        "sku", F.col("approx_units_lost").cast("bigint")
    )


def sampled_stockout_rate(sales: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Overall stockout rate from a Bernoulli sample of sales rows."""
    s = sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    g = s.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.count_if(F.col("stockout_flag") == 1).alias("stockout_rows"),
    )
    return g.select(
        "sampled_rows", "stockout_rows",
        F.try_divide(F.col("stockout_rows") * F.lit(100.0), F.col("sampled_rows")).alias("est_stockout_rate_pct"),
    )


def approx_abc_classification(products: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """ABC tier and cumulative revenue share of every SKU. The share comes
    from the distributed running sum, so it is exact, within any bound."""
    r = revenue_positions(products, rows_per_bucket)
    pct = F.try_divide(F.col("_running").cast("double") * F.lit(100.0), F.col("_total").cast("double"))
    return r.select("sku", pct.alias("approx_cumulative_pct"), exact_tier().alias("abc_tier"))


# DuckDB statement over the raw tables stating what the latency report returns.
FEED_LATENCY_REPORT_SQL = f"""{_cte("sales_orders")},
d AS (SELECT week_start_date,
        CAST(floor((epoch_us(loaded_at) / 1e6 - epoch(week_start_date + 7)) / 86400) AS INTEGER) AS delay
      FROM so WHERE week_start_date IS NOT NULL)
SELECT week_start_date, count(*) AS rows, count(*) FILTER (WHERE delay >= 21) AS late_rows,
  CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay_days, max(delay) AS max_delay_days
FROM d GROUP BY week_start_date"""
