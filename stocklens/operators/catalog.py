"""Product-catalog analyses: stock cover, revenue, turnover and shipping.

These read only the product master and its dimensions. Dimensions are small
and Spark broadcasts them on its own when their size is known to be below
the broadcast threshold; nothing here forces a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.sqltext import cents as _c, ratio as _r, typed_cte as _cte
from stocklens.functions.numeric import round_ratio, units


def inventory_snapshot(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per SKU: category, starting stock, average weekly demand and days of
    supply (stock * 365 / annual units), each rounded to one place."""
    p = products.select("sku", "category_id", "starting_stock", "annual_units_sold")
    j = p.join(categories.select("category_id", "category_name"), "category_id")
    units_sold = F.col("annual_units_sold")
    return j.select(
        "sku",
        "category_name",
        "starting_stock",
        round_ratio(units_sold, F.lit(52), 1, "decimal(20,1)").alias("avg_weekly_demand"),
        round_ratio(
            F.col("starting_stock").cast("bigint") * F.lit(365), units_sold, 1, "decimal(20,1)"
        ).alias("days_of_supply"),
    )


def category_revenue(products: DataFrame, categories: DataFrame) -> DataFrame:
    """SKU count, total revenue and mean revenue per SKU for each category
    name; categories sharing a name merge."""
    j = products.select("category_id", "revenue_generated").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    g = j.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("num_skus"),
        F.sum("revenue_generated").alias("total_revenue"),
        F.sum(units("revenue_generated", 2)).alias("_cents"),
        F.count("revenue_generated").alias("_n"),
    )
    return g.select(
        "category_name",
        "num_skus",
        F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        round_ratio(F.col("_cents"), F.col("_n"), 2, "decimal(22,2)", num_scale=2).alias(
            "avg_revenue_per_sku"
        ),
    )


def category_turnover(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Turnover per category name: sum of cost of goods sold over the
    average stock value. As a sum over an average it equals the usual ratio
    times the number of products with a stock value."""
    cost = units("manufacturing_costs", 2)
    j = products.select(
        "category_id",
        (cost * F.col("annual_units_sold")).alias("_cogs"),
        (cost * F.col("starting_stock")).alias("_stock_value"),
    ).join(categories.select("category_id", "category_name"), "category_id")
    g = j.groupBy("category_name").agg(
        F.sum("_cogs").alias("_cogs"),
        F.sum("_stock_value").alias("_value"),
        F.count("_stock_value").alias("_n"),
    )
    return g.select(
        "category_name",
        round_ratio(F.col("_cogs") * F.col("_n"), F.col("_value"), 2, "decimal(20,2)").alias(
            "turnover_ratio"
        ),
    )


def shipping_efficiency(products: DataFrame) -> DataFrame:
    """SKU count, mean shipping cost and mean shipping time per carrier and
    transport mode, labels taken exactly as stored."""
    g = products.groupBy("shipping_carriers", "transportation_modes").agg(
        F.count(F.lit(1)).alias("num_skus"),
        F.sum(units("shipping_costs", 2)).alias("_cost"),
        F.count("shipping_costs").alias("_n_cost"),
        F.sum(F.col("shipping_times").cast("bigint")).alias("_time"),
        F.count("shipping_times").alias("_n_time"),
    )
    return g.select(
        "shipping_carriers",
        "transportation_modes",
        "num_skus",
        round_ratio(F.col("_cost"), F.col("_n_cost"), 2, "decimal(14,2)", num_scale=2).alias(
            "avg_shipping_cost"
        ),
        round_ratio(F.col("_time"), F.col("_n_time"), 1, "decimal(14,1)").alias(
            "avg_shipping_time_days"
        ),
    )


def warehouse_inventory_value(products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units and cost value of starting stock held in each warehouse."""
    p = products.select(
        "warehouse_id",
        "starting_stock",
        (F.col("starting_stock").cast("decimal(10,0)") * F.col("manufacturing_costs")).alias(
            "_value"
        ),
    )
    per = p.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("num_skus"),
        F.sum(F.col("starting_stock").cast("bigint")).alias("_units"),
        F.sum("_value").alias("_value"),
    )
    j = per.join(warehouses.select("warehouse_id", "warehouse_name", "city"), "warehouse_id")
    return j.select(
        "warehouse_id",
        "warehouse_name",
        "city",
        "num_skus",
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("stock_units"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(24,2)").alias("stock_value"),
    )


def supplier_concentration_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """How concentrated each category's products are on few suppliers:
    supplier count, the top supplier and its share, and the
    Herfindahl-Hirschman index of supplier shares (0 to 10000)."""
    j = (
        products.where(F.col("supplier_id").isNotNull())
        .select("category_id", "supplier_id")
        .join(categories.select("category_id", "category_name"), "category_id")
    )
    per = j.groupBy("category_name", "supplier_id").agg(F.count(F.lit(1)).alias("_n"))
    g = per.groupBy("category_name").agg(
        F.sum("_n").alias("num_skus"),
        F.count(F.lit(1)).alias("num_suppliers"),
        # Most products first, then the smallest id.
        F.max(F.struct(F.col("_n"), (-F.col("supplier_id")).alias("_neg_id"))).alias("_top"),
        F.sum(F.col("_n") * F.col("_n")).alias("_sq"),
    )
    n = F.col("num_skus")
    return g.select(
        "category_name",
        "num_skus",
        "num_suppliers",
        (-F.col("_top._neg_id")).alias("top_supplier_id"),
        round_ratio(F.col("_top._n") * F.lit(100), n, 1, "decimal(10,1)").alias(
            "top_supplier_share_pct"
        ),
        round_ratio(F.col("_sq") * F.lit(10000), n * n, 0, "decimal(10,0)").alias("hhi"),
    )


# DuckDB statements over the raw tables stating what each job returns.

INVENTORY_SNAPSHOT_SQL = f"""{_cte("products", "categories")}
SELECT p.sku, c.category_name, p.starting_stock,
  {_r("p.annual_units_sold", "52", 1, "DECIMAL(20,1)")} AS avg_weekly_demand,
  {_r("p.starting_stock::BIGINT * 365", "p.annual_units_sold", 1, "DECIMAL(20,1)")} AS days_of_supply
FROM p JOIN c ON p.category_id = c.category_id"""

CATEGORY_REVENUE_SQL = f"""{_cte("products", "categories")}
SELECT c.category_name, count(*) AS num_skus,
  CAST(sum(p.revenue_generated) AS DECIMAL(22,2)) AS total_revenue,
  {_r(f"sum({_c('p.revenue_generated')})", "count(p.revenue_generated)", 2, "DECIMAL(22,2)", 2)} AS avg_revenue_per_sku
FROM p JOIN c ON p.category_id = c.category_id
GROUP BY c.category_name"""

CATEGORY_TURNOVER_SQL = f"""{_cte("products", "categories")}
SELECT c.category_name,
  {_r(f"sum({_c('p.manufacturing_costs')} * p.annual_units_sold) * count({_c('p.manufacturing_costs')} * p.starting_stock)",
      f"sum({_c('p.manufacturing_costs')} * p.starting_stock)", 2, "DECIMAL(20,2)")} AS turnover_ratio
FROM p JOIN c ON p.category_id = c.category_id
GROUP BY c.category_name"""

SHIPPING_EFFICIENCY_SQL = f"""{_cte("products")}
SELECT shipping_carriers, transportation_modes, count(*) AS num_skus,
  {_r(f"sum({_c('shipping_costs')})", "count(shipping_costs)", 2, "DECIMAL(14,2)", 2)} AS avg_shipping_cost,
  {_r("sum(shipping_times)", "count(shipping_times)", 1, "DECIMAL(14,1)")} AS avg_shipping_time_days
FROM p GROUP BY shipping_carriers, transportation_modes"""

WAREHOUSE_INVENTORY_VALUE_SQL = f"""{_cte("products", "warehouses")}
SELECT w.warehouse_id, w.warehouse_name, w.city, count(*) AS num_skus,
  coalesce(sum(p.starting_stock), 0)::BIGINT AS stock_units,
  CAST(coalesce(sum(p.starting_stock * p.manufacturing_costs), 0) AS DECIMAL(24,2)) AS stock_value
FROM p JOIN w ON p.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_id, w.warehouse_name, w.city"""

SUPPLIER_CONCENTRATION_BY_CATEGORY_SQL = f"""{_cte("products", "categories")},
per AS (SELECT c.category_name, p.supplier_id, count(*) AS n
        FROM p JOIN c ON p.category_id = c.category_id
        WHERE p.supplier_id IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT category_name, sum(n) AS num_skus, count(*) AS num_suppliers, sum(n * n) AS sq FROM per GROUP BY 1),
top AS (SELECT category_name, supplier_id, n,
        row_number() OVER (PARTITION BY category_name ORDER BY n DESC, supplier_id) AS rk FROM per)
SELECT tot.category_name, tot.num_skus::BIGINT AS num_skus, tot.num_suppliers, top.supplier_id AS top_supplier_id,
  {_r("top.n * 100", "tot.num_skus", 1, "DECIMAL(10,1)")} AS top_supplier_share_pct,
  {_r("tot.sq * 10000", "tot.num_skus * tot.num_skus", 0, "DECIMAL(10,0)")} AS hhi
FROM tot JOIN top ON tot.category_name = top.category_name AND top.rk = 1"""


def normalize_catalog(flat: DataFrame) -> dict[str, DataFrame]:
    """Split a flat product list that carries category, supplier and city
    names into three dimensions with new surrogate ids, plus products.

    Ids run from 1 in ascending order of the distinct non-null names, which
    the distributed global order assigns. A supplier takes the least
    non-null head-office location among its rows; a warehouse is named
    after its city. Products point at the new ids (null when the name is).
    """
    from stocklens.functions.ordering import SortKey, global_positions

    def numbered(names: DataFrame, name: str, id_col: str) -> DataFrame:
        pos = global_positions(names, [SortKey(name)])
        return pos.withColumn(id_col, F.col("_pos").cast("int")).drop("_pos", "_rows")

    cats = numbered(
        flat.where(F.col("category_name").isNotNull()).select("category_name").distinct(),
        "category_name", "category_id",
    ).select("category_id", "category_name")
    sups = numbered(
        flat.where(F.col("supplier_name").isNotNull()).groupBy("supplier_name")
        .agg(F.min("hq_location").alias("hq_location")),
        "supplier_name", "supplier_id",
    ).select("supplier_id", "supplier_name", "hq_location")
    whs = numbered(
        flat.where(F.col("city").isNotNull()).select("city").distinct(), "city", "warehouse_id"
    ).select("warehouse_id", F.concat(F.col("city"), F.lit(" Fulfillment Center")).alias("warehouse_name"), "city")
    products = (
        flat.join(cats, "category_name", "left")
        .join(sups.select("supplier_id", "supplier_name"), "supplier_name", "left")
        .join(whs.select("warehouse_id", "city"), "city", "left")
        .drop("category_name", "supplier_name", "hq_location", "city")
    )
    return {"categories": cats, "suppliers": sups, "warehouses": whs, "products": products}
