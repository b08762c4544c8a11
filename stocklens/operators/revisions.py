"""How figures changed as late and restated reports came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.numeric import lost_units, round_ratio
from stocklens.functions.sqltext import ratio as _r, typed_cte as _cte


def stockout_rate_revisions(sales: DataFrame) -> DataFrame:
    """Each month's stockout rate and units lost as known at the end of every
    month in which sales rows were loaded.

    A version of a record counts from the month it was loaded in until a newer
    one takes its place. So it adds its share to its own month once and later
    takes it away again. These changes are summed per load month and month, a
    small table whatever the number of records, and add up to the figures of
    each month end.
    """
    month = lambda c: F.trunc(c, "month")
    values = ["week_start_date", "stockout_flag", lost_units().alias("lost")]
    versions = sales.groupBy("so_id", month("loaded_at").alias("known_from")).agg(F.max(F.struct("loaded_at", *values)).alias("v"))
    # At most one row for each record and month in which it was loaded.
    later = Window.partitionBy("so_id").orderBy("known_from")
    versions = versions.withColumn("replaced_in", F.lead("known_from").over(later))
    steps = F.array(F.struct(F.col("known_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_in").alias("at"), F.lit(-1).alias("sign")))
    share = versions.where("v.week_start_date is not null").select(month("v.week_start_date").alias("month"), "v.stockout_flag", "v.lost", F.explode(steps).alias("step"))
    total = lambda c: F.sum(F.col("step.sign") * c).cast("bigint")
    flag, lost = F.col("stockout_flag").cast("bigint"), F.col("lost")
    changes = share.where("step.at is not null").groupBy(F.col("step.at").alias("changed_in"), "month").agg(
        total(F.lit(1)).alias("records"), total(flag.isNotNull().cast("int")).alias("flagged"), total(F.coalesce(flag, F.lit(0))).alias("flags"), total(F.coalesce(lost, F.lit(0))).alias("lost")
    )
    # One entry for each calendar month.
    ends = F.array(*[F.lit(r[0]) for r in sales.select(month("loaded_at")).where("loaded_at is not null").distinct().collect()]).cast("array<date>")
    known = changes.withColumn("as_of_month", F.explode(F.filter(ends, lambda end: end >= F.col("changed_in"))))
    figures = known.groupBy("as_of_month", "month").agg(*[F.sum(c).alias(c) for c in ("records", "flagged", "flags", "lost")])
    rate = F.when(F.col("flagged") > 0, round_ratio(F.col("flags") * 100, F.col("records"), 1, "decimal(10,1)"))
    return figures.where("records > 0").select("as_of_month", "month", "records", rate.alias("stockout_rate_pct"), F.col("lost").cast("bigint").alias("units_lost"))


STOCKOUT_RATE_REVISIONS_SQL = f"""{_cte("sales_orders")},
m AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS as_of FROM so),
k AS (SELECT DISTINCT m.as_of, so.* FROM m JOIN so ON date_trunc('month', so.loaded_at)::DATE <= m.as_of
      QUALIFY so.loaded_at = max(so.loaded_at) OVER (PARTITION BY m.as_of, so.so_id))
SELECT as_of AS as_of_month, date_trunc('month', week_start_date)::DATE AS month, count(*) AS records,
  {_r("100 * sum(stockout_flag)", "count(*)", 1, "DECIMAL(10,1)")} AS stockout_rate_pct,
  coalesce(sum(qty_demanded - qty_fulfilled), 0)::BIGINT AS units_lost
FROM k WHERE week_start_date IS NOT NULL GROUP BY 1, 2"""
