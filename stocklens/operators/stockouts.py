"""Stockouts and the sales they lose.

Sales rows are reduced to one row per SKU (or per SKU and period) before
they meet the product master, so only small partial aggregates cross the
network; a SKU that holds a large share of all rows is combined map-side.

Two stockout-rate rules exist and are kept apart on purpose:
``flagged_rows`` counts rows whose flag is exactly 1, while ``flag_sum``
adds the flag values themselves (a 2 counts 2, nulls are skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.sqltext import ratio as _r, typed_cte as _cte
from stocklens.functions.numeric import lost_units, round_ratio, units
from stocklens.functions.ordering import SortKey, positions_within

RATE = "decimal(10,1)"


def sku_sales_summary(sales: DataFrame, *keys: str) -> DataFrame:
    """Per ``sku`` (and any extra ``keys``): rows, flagged rows, flag sum,
    lost units and demand moments. Every row counts, repeats included."""
    lost = lost_units()
    demand = F.col("qty_demanded").cast("bigint")
    return sales.groupBy("sku", *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stockout_flag") == 1).alias("flagged_rows"),
        F.sum(F.col("stockout_flag").cast("bigint")).alias("flag_sum"),
        F.sum(lost).alias("units_lost"),
        F.count("qty_demanded").alias("demand_n"),
        F.sum(demand).alias("demand_sum"),
        F.sum(demand * demand).alias("demand_sq"),
    )


def flagged_rate(flagged: str = "flagged_rows", rows: str = "rows"):
    return round_ratio(F.col(flagged) * F.lit(100), F.col(rows), 1, RATE)


def stockout_frequency(sales: DataFrame) -> DataFrame:
    """Per SKU with lost units: weeks flagged as stockouts, the stockout
    rate, and total units lost, whatever the flags say."""
    s = sku_sales_summary(sales).where(F.col("units_lost") > 0)
    return s.select(
        "sku",
        F.col("flagged_rows").alias("stockout_weeks"),
        flagged_rate().alias("stockout_rate_pct"),
        F.col("units_lost").alias("total_units_lost"),
    )


def _lost_value(units_col: str = "units_lost", price: str = "price"):
    return F.col(units_col).cast("decimal(20,0)") * F.col(price)


def lost_revenue(sales: DataFrame, products: DataFrame, categories: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` SKUs that lost the most revenue to unmet demand."""
    per = sku_sales_summary(sales).select("sku", "units_lost").where(F.col("units_lost") > 0)
    j = per.join(products.select("sku", "category_id", "price"), "sku").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    out = j.select(
        "sku",
        "category_name",
        "units_lost",
        _lost_value().cast("decimal(24,2)").alias("est_revenue_lost"),
    )
    return out.orderBy(F.col("est_revenue_lost").desc_nulls_first(), F.col("sku").asc()).limit(k)


def _sku_lost_values(sales: DataFrame, products: DataFrame, *product_cols: str) -> DataFrame:
    per = sku_sales_summary(sales).select("sku", "units_lost")
    j = per.join(products.select("sku", "price", *product_cols), "sku")
    return j.withColumn(
        "_value", F.when(F.col("units_lost") > 0, _lost_value())
    )


def lost_revenue_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and estimated revenue lost to unmet demand per category name."""
    j = _sku_lost_values(sales, products, "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    g = j.groupBy("category_name").agg(
        F.count_if(F.col("units_lost") > 0).alias("skus_with_loss"),
        F.sum("units_lost").alias("units_lost"),
        F.sum("_value").alias("_value"),
    )
    return g.select(
        "category_name",
        "skus_with_loss",
        F.col("units_lost").cast("bigint"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(24,2)").alias("est_revenue_lost"),
    )


def lost_revenue_by_warehouse(sales: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units and estimated revenue lost to unmet demand per warehouse."""
    per = _sku_lost_values(sales, products, "warehouse_id")
    g = per.groupBy("warehouse_id").agg(
        F.sum("units_lost").alias("units_lost"), F.sum("_value").alias("_value")
    )
    j = g.join(warehouses.select("warehouse_id", "warehouse_name", "city"), "warehouse_id")
    return j.select(
        "warehouse_id",
        "warehouse_name",
        "city",
        F.col("units_lost").cast("bigint"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(24,2)").alias("est_revenue_lost"),
    )


STREAK_ORDER_CHUNK = SortKey("week_start_date", ascending=True, nulls_first=False)
STREAK_ORDER = [SortKey("so_id"), SortKey("loaded_at")]


def streak_runs(sales: DataFrame) -> DataFrame:
    """Every run of consecutive flagged rows per SKU: ``sku``, ``run``
    (an id unique within the SKU), ``length`` and ``start_week``.

    Rows are ordered by week (nulls last), record id and load time. A run
    is a maximal sequence of rows whose flag is exactly 1; missing calendar
    weeks do not break it. Flagged rows of one run share the difference
    between their row number and their number among flagged rows.
    """
    base = sales.select(
        "sku", "week_start_date", "so_id", "loaded_at",
        (F.col("stockout_flag") == 1).alias("_flag"),
    ).withColumn("_flag", F.coalesce(F.col("_flag"), F.lit(False)))
    pos = positions_within(
        base, ["sku"], STREAK_ORDER_CHUNK, STREAK_ORDER,
        running={"_flag_pos": F.col("_flag").cast("int")},
    )
    flagged = pos.where("_flag").withColumn("run", F.col("_pos") - F.col("_flag_pos"))
    return flagged.groupBy("sku", "run").agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct(F.col("_pos"), F.col("week_start_date"))).alias("_first"),
    ).select("sku", "run", "length", F.col("_first.week_start_date").alias("start_week"),
             F.col("_first._pos").alias("start_pos"))


def stockout_streaks(sales: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` SKUs with the longest run of consecutive stockout rows."""
    runs = streak_runs(sales)
    per = runs.groupBy("sku").agg(F.max("length").alias("longest_stockout_streak_weeks"))
    return per.orderBy(
        F.col("longest_stockout_streak_weeks").desc(), F.col("sku").asc_nulls_last()
    ).limit(k)


def stockout_streaks_all(sales: DataFrame) -> DataFrame:
    """Every SKU's number of stockout runs, its longest run, and the week
    in which the earliest longest run began."""
    runs = streak_runs(sales)
    g = runs.groupBy("sku").agg(
        F.count(F.lit(1)).alias("streaks"),
        # Longest first, then the earliest start.
        F.max(F.struct(F.col("length"), (-F.col("start_pos")).alias("_neg_start"),
                       F.col("start_week"))).alias("_best"),
    )
    return g.select(
        "sku",
        "streaks",
        F.col("_best.length").alias("longest_streak"),
        F.col("_best.start_week").alias("longest_start"),
    )


def _sum_rate(flag_sum: str = "flag_sum", rows: str = "rows"):
    return round_ratio(F.col(flag_sum) * F.lit(100), F.col(rows), 1, RATE)


def warehouse_stockouts(sales: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stockout rate (sum of flags over rows) and number of SKUs with sales
    per warehouse name and city; sites sharing both merge."""
    per = sku_sales_summary(sales).select("sku", "rows", "flag_sum")
    j = per.join(products.select("sku", "warehouse_id"), "sku").join(
        warehouses.select("warehouse_id", "warehouse_name", "city"), "warehouse_id"
    )
    g = j.groupBy("warehouse_name", "city").agg(
        F.count(F.lit(1)).alias("skus_assigned"),
        F.sum("flag_sum").alias("flag_sum"),
        F.sum("rows").alias("rows"),
    )
    return g.select("warehouse_name", "city", "skus_assigned", _sum_rate().alias("stockout_rate_pct"))


def city_category_risk(sales: DataFrame, products: DataFrame, warehouses: DataFrame,
                       categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` city and category pairs with the highest stockout rate."""
    per = sku_sales_summary(sales).select("sku", "rows", "flag_sum")
    j = (
        per.join(products.select("sku", "warehouse_id", "category_id"), "sku")
        .join(warehouses.select("warehouse_id", "city"), "warehouse_id")
        .join(categories.select("category_id", "category_name"), "category_id")
    )
    g = j.groupBy("city", "category_name").agg(
        F.count(F.lit(1)).alias("num_skus"),
        F.sum("flag_sum").alias("flag_sum"),
        F.sum("rows").alias("rows"),
    )
    out = g.select("city", "category_name", "num_skus", _sum_rate().alias("stockout_rate_pct"))
    return out.orderBy(
        F.col("stockout_rate_pct").desc_nulls_first(),
        F.col("city").asc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
    ).limit(k)


def _period_summary(sales: DataFrame, period) -> DataFrame:
    return sales.groupBy(period).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stockout_flag") == 1).alias("flagged_rows"),
        F.sum(F.col("stockout_flag").cast("bigint")).alias("flag_sum"),
        F.sum(lost_units()).alias("units_lost"),
    )


def monthly_stockouts(sales: DataFrame) -> DataFrame:
    """SKU-weeks, stockout rate and units lost per calendar month; a week
    belongs wholly to the month in which it starts."""
    g = _period_summary(sales, F.trunc("week_start_date", "month").alias("month"))
    return g.select(
        "month",
        F.col("rows").alias("sku_weeks"),
        _sum_rate().alias("stockout_rate_pct"),
        "units_lost",
    )


def monthly_stockout_change(sales: DataFrame) -> DataFrame:
    """Monthly stockout rate and its change in points from the previous
    month with data. There is one row per month, so the ordering window
    is tiny."""
    from pyspark.sql import Window

    m = monthly_stockouts(sales)
    w = Window.orderBy(F.col("month").asc_nulls_last())
    prior = F.lag("stockout_rate_pct").over(w)
    return m.select(
        "month",
        "stockout_rate_pct",
        (F.col("stockout_rate_pct") - prior).cast("decimal(11,1)").alias("change_vs_prior_month"),
    )


def weekly_stockouts(sales: DataFrame) -> DataFrame:
    """Rows, flagged rows, stockout rate and units lost per week."""
    g = _period_summary(sales, F.col("week_start_date"))
    return g.select(
        "week_start_date",
        F.col("rows").alias("sku_weeks"),
        F.col("flagged_rows").alias("stockout_rows"),
        flagged_rate().alias("stockout_rate_pct"),
        "units_lost",
    )


# DuckDB statements over the raw tables stating what each job returns.
_SKU = """per_sku AS (
  SELECT sku, count(*) AS rows, count(*) FILTER (WHERE stockout_flag = 1) AS flagged,
    sum(stockout_flag) AS flag_sum, sum(qty_demanded::BIGINT - qty_fulfilled) AS units_lost
  FROM so GROUP BY sku)"""

STOCKOUT_FREQUENCY_SQL = f"""{_cte("sales_orders")}, {_SKU}
SELECT sku, flagged AS stockout_weeks, {_r("flagged * 100", "rows", 1, "DECIMAL(10,1)")} AS stockout_rate_pct,
  units_lost::BIGINT AS total_units_lost
FROM per_sku WHERE units_lost > 0"""

LOST_REVENUE_SQL = f"""{_cte("sales_orders", "products", "categories")}, {_SKU}
SELECT s.sku, c.category_name, s.units_lost::BIGINT AS units_lost,
  CAST(s.units_lost * p.price AS DECIMAL(24,2)) AS est_revenue_lost
FROM per_sku s JOIN p ON s.sku = p.sku JOIN c ON p.category_id = c.category_id
WHERE s.units_lost > 0
ORDER BY est_revenue_lost DESC NULLS FIRST, s.sku LIMIT 15"""

LOST_REVENUE_BY_CATEGORY_SQL = f"""{_cte("sales_orders", "products", "categories")}, {_SKU}
SELECT c.category_name, count(*) FILTER (WHERE s.units_lost > 0) AS skus_with_loss,
  sum(s.units_lost)::BIGINT AS units_lost,
  CAST(coalesce(sum(CASE WHEN s.units_lost > 0 THEN s.units_lost * p.price END), 0) AS DECIMAL(24,2)) AS est_revenue_lost
FROM per_sku s JOIN p ON s.sku = p.sku JOIN c ON p.category_id = c.category_id
GROUP BY c.category_name"""

LOST_REVENUE_BY_WAREHOUSE_SQL = f"""{_cte("sales_orders", "products", "warehouses")}, {_SKU}
SELECT w.warehouse_id, w.warehouse_name, w.city, sum(s.units_lost)::BIGINT AS units_lost,
  CAST(coalesce(sum(CASE WHEN s.units_lost > 0 THEN s.units_lost * p.price END), 0) AS DECIMAL(24,2)) AS est_revenue_lost
FROM per_sku s JOIN p ON s.sku = p.sku JOIN w ON p.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_id, w.warehouse_name, w.city"""

_STREAKS = f"""{_cte("sales_orders")},
numbered AS (
  SELECT sku, week_start_date, coalesce(stockout_flag = 1, false) AS f,
    row_number() OVER (PARTITION BY sku ORDER BY week_start_date NULLS LAST, so_id, loaded_at) AS rn
  FROM so),
flagged AS (
  SELECT *, rn - row_number() OVER (PARTITION BY sku ORDER BY rn) AS grp FROM numbered WHERE f),
runs AS (
  SELECT sku, grp, count(*) AS len, min(rn) AS start_rn, arg_min(week_start_date, rn) AS start_week
  FROM flagged GROUP BY sku, grp)"""

STOCKOUT_STREAKS_SQL = f"""{_STREAKS}
SELECT sku, max(len)::BIGINT AS longest_stockout_streak_weeks FROM runs GROUP BY sku
ORDER BY longest_stockout_streak_weeks DESC, sku NULLS LAST LIMIT 15"""

STOCKOUT_STREAKS_ALL_SQL = f"""{_STREAKS}
SELECT sku, count(*) AS streaks, max(len)::BIGINT AS longest_streak,
  arg_min(start_week, (-len, start_rn)) AS longest_start
FROM runs GROUP BY sku"""

WAREHOUSE_STOCKOUTS_SQL = f"""{_cte("sales_orders", "products", "warehouses")}
SELECT w.warehouse_name, w.city, count(DISTINCT so.sku) AS skus_assigned,
  {_r("sum(so.stockout_flag) * 100", "count(*)", 1, "DECIMAL(10,1)")} AS stockout_rate_pct
FROM so JOIN p ON so.sku = p.sku JOIN w ON p.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_name, w.city"""

CITY_CATEGORY_RISK_SQL = f"""{_cte("sales_orders", "products", "warehouses", "categories")}
SELECT w.city, c.category_name, count(DISTINCT so.sku) AS num_skus,
  {_r("sum(so.stockout_flag) * 100", "count(*)", 1, "DECIMAL(10,1)")} AS stockout_rate_pct
FROM so JOIN p ON so.sku = p.sku JOIN w ON p.warehouse_id = w.warehouse_id JOIN c ON p.category_id = c.category_id
GROUP BY w.city, c.category_name
ORDER BY stockout_rate_pct DESC NULLS FIRST, w.city NULLS LAST, c.category_name NULLS LAST LIMIT 10"""

MONTHLY_STOCKOUTS_SQL = f"""{_cte("sales_orders")}
SELECT date_trunc('month', week_start_date)::DATE AS month, count(*) AS sku_weeks,
  {_r("sum(stockout_flag) * 100", "count(*)", 1, "DECIMAL(10,1)")} AS stockout_rate_pct,
  sum(qty_demanded::BIGINT - qty_fulfilled)::BIGINT AS units_lost
FROM so GROUP BY 1"""

MONTHLY_STOCKOUT_CHANGE_SQL = f"""WITH m AS ({MONTHLY_STOCKOUTS_SQL})
SELECT month, stockout_rate_pct,
  CAST(stockout_rate_pct - lag(stockout_rate_pct) OVER (ORDER BY month NULLS LAST) AS DECIMAL(11,1)) AS change_vs_prior_month
FROM m"""

WEEKLY_STOCKOUTS_SQL = f"""{_cte("sales_orders")}
SELECT week_start_date, count(*) AS sku_weeks, count(*) FILTER (WHERE stockout_flag = 1) AS stockout_rows,
  {_r("count(*) FILTER (WHERE stockout_flag = 1) * 100", "count(*)", 1, "DECIMAL(10,1)")} AS stockout_rate_pct,
  sum(qty_demanded::BIGINT - qty_fulfilled)::BIGINT AS units_lost
FROM so GROUP BY week_start_date"""
