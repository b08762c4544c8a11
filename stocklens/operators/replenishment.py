"""Replenishment: safety stock, reorder points, stock cover and the weekly
stock ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.sqltext import ratio as _r, stddev as _sd, typed_cte as _cte
from stocklens.functions.numeric import round_ratio, sample_stddev
from stocklens.functions.versions import current_versions
from stocklens.operators.stockouts import sku_sales_summary
from stocklens.operators.suppliers import AS_OF, open_purchase_orders

YEAR_START = dt.date(2024, 1, 1)


def sku_lead_time_summary(purchase_orders: DataFrame, *keys: str) -> DataFrame:
    """Per ``sku`` (and extra ``keys``): order rows and the count, sum and
    sum of squares of non-null actual lead times."""
    lt = F.col("actual_lead_time_days").cast("bigint")
    return purchase_orders.groupBy("sku", *keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(lt).alias("lt_n"),
        F.sum(lt).alias("lt_sum"),
        F.sum(lt * lt).alias("lt_sq"),
    )


def demand_and_lead_times(sales: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Counts and sums of demand and lead times of each SKU that has both
    sales and orders, with the unrounded ``mean_demand`` a week, its sample
    deviation ``demand_sd`` (0 when undefined) and the mean ``lead_weeks``."""
    d = sku_sales_summary(sales).select("sku", "demand_n", "demand_sum", "demand_sq")
    lt = sku_lead_time_summary(purchase_orders).select("sku", "lt_n", "lt_sum", "lt_sq")
    return d.join(lt, "sku").withColumns({
        "mean_demand": F.col("demand_sum").cast("double") / F.col("demand_n").cast("double"),
        "demand_sd": F.coalesce(sample_stddev(F.col("demand_n"), F.col("demand_sum"), F.col("demand_sq")), F.lit(0.0)),
        "lead_weeks": F.col("lt_sum").cast("double") / (F.col("lt_n") * 7).cast("double"),
    })


def reorder_points(sales: DataFrame, purchase_orders: DataFrame, z: float = 1.65) -> DataFrame:
    """Safety stock and reorder point per SKU.

    With d the mean weekly demand, s its sample deviation (0 when undefined)
    and L the mean actual lead time in weeks: safety stock is
    z * s * sqrt(max(L, 1)) and the reorder point d * L + safety stock, both
    rounded from unrounded inputs. The one-week floor applies only under the
    root. There is deliberately no lead-time variance term.
    """
    j = demand_and_lead_times(sales, purchase_orders)
    mean_d, s, weeks = F.col("mean_demand"), F.col("demand_sd"), F.col("lead_weeks")
    ss = F.lit(z) * s * F.sqrt(F.greatest(weeks, F.lit(1.0)))
    # With no spread the reorder point is a ratio of integers: round it
    # exactly. Otherwise it is irrational and a double is as exact as needed.
    exact_rop = round_ratio(
        F.col("demand_sum") * F.col("lt_sum"), F.col("demand_n") * F.col("lt_n") * 7, 0, "decimal(20,0)"
    )
    rop = F.when(F.col("lt_n") == 0, F.lit(None)).when(
        s == 0, exact_rop
    ).otherwise(F.round(mean_d * weeks + ss, 0).cast("decimal(20,0)"))
    return j.select(
        "sku",
        round_ratio(F.col("demand_sum"), F.col("demand_n"), 1, "decimal(20,1)").alias("avg_weekly_demand"),
        round_ratio(F.col("lt_sum"), F.col("lt_n") * 7, 2, "decimal(20,2)").alias("avg_lead_time_weeks"),
        F.round(ss, 0).cast("decimal(20,0)").alias("safety_stock"),
        rop.alias("reorder_point"),
    )


def latest_stock(sales: DataFrame) -> DataFrame:
    """Per SKU, the ending stock of its latest week among current sales
    versions: ``sku``, ``last_week``, ``latest_stock``."""
    cur = current_versions(sales, "so_id").where(
        F.col("week_start_date").isNotNull() & F.col("ending_stock").isNotNull()
    )
    g = cur.groupBy("sku").agg(
        F.max(F.struct("week_start_date", "so_id", "ending_stock")).alias("_last")
    )
    return g.select(
        "sku",
        F.col("_last.week_start_date").alias("last_week"),
        F.col("_last.ending_stock").alias("latest_stock"),
    )


def reorder_alerts(sales: DataFrame, purchase_orders: DataFrame, z: float = 1.65) -> DataFrame:
    """SKUs whose latest recorded stock is at or below the reorder point."""
    rop = reorder_points(sales, purchase_orders, z).select("sku", "reorder_point")
    j = latest_stock(sales).join(rop, "sku").where(
        F.col("reorder_point").isNotNull() & (F.col("latest_stock") <= F.col("reorder_point"))
    )
    return j.select(
        "sku",
        "last_week",
        "latest_stock",
        "reorder_point",
        (F.col("reorder_point") - F.col("latest_stock")).cast("decimal(21,0)").alias("shortfall"),
    )


def draft_order_lines(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame,
                      as_of: dt.date = AS_OF) -> DataFrame:
    """What to order next: products whose latest stock and units on their way
    are together at or below the reorder point, with the least number of whole
    lots that lifts them to it. A product without a lot size is ordered by the
    unit."""
    open_orders = open_purchase_orders(purchase_orders, as_of).select("po_id")
    quantities = current_versions(purchase_orders, "po_id").select("po_id", "sku", "qty_ordered")
    on_order = quantities.join(open_orders, "po_id", "left_semi").groupBy("sku").agg(F.sum(F.col("qty_ordered").cast("bigint")).alias("on_order"))
    needed = reorder_points(sales, purchase_orders).where("reorder_point is not null").select("sku", "reorder_point")
    lines = products.select("sku", "supplier_id", "std_order_qty").join(latest_stock(sales), "sku").join(needed, "sku").join(on_order, "sku", "left")
    lines = lines.withColumn("on_order", F.coalesce("on_order", F.lit(0)).cast("bigint"))
    gap = (F.col("reorder_point") - F.col("latest_stock") - F.col("on_order")).cast("decimal(22,0)")
    lot = F.greatest(F.coalesce("std_order_qty", F.lit(1)), F.lit(1)).cast("decimal(10,0)")
    lots = F.greatest(F.call_function("div", gap + lot - 1, lot), F.lit(1))
    return lines.where(gap >= 0).select(
        "sku", "supplier_id", "latest_stock", "on_order", "reorder_point", (lots.cast("decimal(22,0)") * lot).cast("decimal(22,0)").alias("order_qty")
    )


def dead_stock_skus(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products holding stock with no recorded demand at all."""
    d = sku_sales_summary(sales).select("sku", "rows", "demand_sum")
    j = products.where(F.col("starting_stock") > 0).select(
        "sku", "starting_stock", "manufacturing_costs"
    ).join(d, "sku", "left")
    dead = j.where(F.coalesce(F.col("demand_sum"), F.lit(0)) == 0)
    return dead.select(
        "sku",
        "starting_stock",
        (F.col("starting_stock").cast("decimal(10,0)") * F.col("manufacturing_costs"))
        .cast("decimal(22,2)").alias("stock_value"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("sales_rows"),
    )


def inventory_ledger(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame,
                     start: dt.date = YEAR_START, weeks: int = 52) -> DataFrame:
    """Roll each SKU's stock forward week by week, losing unmet demand.

    stock[t] = max(0, stock[t-1] + receipts[t] - demand[t]) needs no loop:
    with S the opening stock plus the running sum of receipts minus demand,
    the cumulative lost demand is C = max(0, -(running min of S)), the
    stock is S + C and the week's loss is the step in C.
    """
    end = start + dt.timedelta(weeks=weeks - 1)
    calendar = products.where(F.col("starting_stock").isNotNull()).select(
        "sku",
        "starting_stock",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 7 DAYS"))).alias("week_start_date"),
    )
    in_year = F.col("week_start_date").between(F.lit(start), F.lit(end))
    demand = sales.where(in_year).groupBy("sku", "week_start_date").agg(
        F.sum(F.col("qty_demanded").cast("bigint")).alias("_demand")
    )
    receipts = (
        purchase_orders.where(F.col("received_date").isNotNull())
        .withColumn("week_start_date", F.trunc("received_date", "week"))
        .where(in_year)
        .groupBy("sku", "week_start_date")
        .agg(F.sum(F.col("qty_ordered").cast("bigint")).alias("_receipts"))
    )
    j = calendar.join(demand, ["sku", "week_start_date"], "left").join(
        receipts, ["sku", "week_start_date"], "left"
    )
    dem = F.coalesce(F.col("_demand"), F.lit(0))
    rec = F.coalesce(F.col("_receipts"), F.lit(0))
    w = Window.partitionBy("sku").orderBy("week_start_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = j.withColumn("_dem", dem).withColumn(
        "_s", F.col("starting_stock").cast("bigint") + F.sum(rec - dem).over(upto)
    )
    c = s.withColumn("_c", F.greatest(F.lit(0), -F.min("_s").over(upto)))
    lost = F.col("_c") - F.coalesce(F.lag("_c").over(w), F.lit(0))
    out = c.withColumn("_lost", lost)
    return out.select(
        "sku",
        "week_start_date",
        F.col("_dem").cast("bigint").alias("qty_demanded"),
        (F.col("_dem") - F.col("_lost")).cast("bigint").alias("qty_fulfilled"),
        F.when(F.col("_lost") > 0, 1).otherwise(0).cast("int").alias("stockout_flag"),
        (F.col("_s") + F.col("_c")).cast("bigint").alias("ending_stock"),
    )


def recorded_stock(sales: DataFrame) -> DataFrame:
    """Per SKU-week of current sales versions with exactly one non-null
    ending stock: that stock."""
    cur = current_versions(sales, "so_id")
    g = cur.groupBy("sku", "week_start_date").agg(
        F.count("ending_stock").alias("_n"), F.max("ending_stock").alias("recorded_stock")
    )
    return g.where(F.col("_n") == 1).drop("_n")


def stock_reconciliation(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """SKU-weeks where recorded stock differs from the rolled-forward
    ledger stock."""
    j = recorded_stock(sales).join(
        ledger.select("sku", "week_start_date", F.col("ending_stock").alias("ledger_stock")),
        ["sku", "week_start_date"],
    )
    return j.where(F.col("recorded_stock") != F.col("ledger_stock")).select(
        "sku",
        "week_start_date",
        "recorded_stock",
        "ledger_stock",
        (F.col("recorded_stock") - F.col("ledger_stock")).cast("bigint").alias("difference"),
    )



# Weeks of demand averaged for stock cover: the week itself and the three
# before it.
COVER_WEEKS = 4


def warehouse_stock_cover(ledger: DataFrame, products: DataFrame, weeks: int = COVER_WEEKS) -> DataFrame:
    """Per warehouse and ledger week: ending ledger stock summed over the
    warehouse's SKUs, the week's demand, and weeks of cover, that stock over
    the mean weekly demand of the last ``weeks`` weeks (the week included;
    fewer at the start of the ledger), 2 places, null when that demand is
    zero. Where cover runs short while another warehouse holds many weeks,
    stock can be moved between sites."""
    wh = products.where(F.col("warehouse_id").isNotNull()).select("sku", "warehouse_id")
    g = ledger.join(wh, "sku").groupBy("warehouse_id", "week_start_date").agg(
        F.sum("ending_stock").alias("_stock"), F.sum("qty_demanded").alias("_demand")
    )
    # One row per warehouse and week: the window holds at most 52 rows.
    w = Window.partitionBy("warehouse_id").orderBy(F.unix_date("week_start_date")).rangeBetween(
        -7 * (weeks - 1), 0
    )
    t = g.withColumn("_dsum", F.sum("_demand").over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    return t.select(
        "warehouse_id", "week_start_date",
        F.col("_stock").cast("bigint").alias("ending_stock"),
        F.col("_demand").cast("bigint").alias("qty_demanded"),
        round_ratio(F.col("_stock") * F.col("_n"), F.col("_dsum"), 2, "decimal(20,2)").alias("weeks_of_cover"),
    )

# DuckDB statements over the raw tables stating what each job returns.
REORDER_POINTS_SQL = f"""{_cte("sales_orders", "purchase_orders")},
d AS (SELECT sku, count(qty_demanded) AS n, sum(qty_demanded) AS s, sum(qty_demanded::BIGINT * qty_demanded) AS ss
      FROM so GROUP BY sku),
l AS (SELECT sku, count(actual_lead_time_days) AS ln, sum(actual_lead_time_days) AS ls FROM po GROUP BY sku),
j AS (SELECT d.*, l.ln, l.ls, coalesce({_sd("d.n", "d.s", "d.ss")}, 0) AS sd,
        l.ls::DOUBLE / (l.ln * 7) AS weeks FROM d JOIN l ON d.sku = l.sku),
k AS (SELECT *, 1.65 * sd * sqrt(greatest(coalesce(weeks, 1), 1)) AS safety FROM j)
SELECT sku, {_r("s", "n", 1, "DECIMAL(20,1)")} AS avg_weekly_demand,
  {_r("ls", "ln * 7", 2, "DECIMAL(20,2)")} AS avg_lead_time_weeks,
  CAST(round(safety, 0) AS DECIMAL(20,0)) AS safety_stock,
  CASE WHEN ln = 0 THEN NULL WHEN sd = 0 THEN {_r("s * ls", "n * ln * 7", 0, "DECIMAL(20,0)")}
       ELSE CAST(round(s::DOUBLE / n * weeks + safety, 0) AS DECIMAL(20,0)) END AS reorder_point
FROM k"""

DEAD_STOCK_SKUS_SQL = f"""{_cte("products", "sales_orders")},
d AS (SELECT sku, count(*) AS rows, sum(qty_demanded) AS dem FROM so GROUP BY sku)
SELECT p.sku, p.starting_stock, CAST(p.starting_stock * p.manufacturing_costs AS DECIMAL(22,2)) AS stock_value,
  coalesce(d.rows, 0) AS sales_rows
FROM p LEFT JOIN d ON p.sku = d.sku
WHERE p.starting_stock > 0 AND coalesce(d.dem, 0) = 0"""

# The ledger by its recurrence, one week at a time: stock = max(0, previous
# stock + receipts - demand), starting from the product's starting stock.
LEDGER_BY_RECURRENCE = """cal AS (SELECT sku, starting_stock, k FROM p, range(52) r(k) WHERE starting_stock IS NOT NULL),
d AS (SELECT sku, week_start_date AS wk, sum(qty_demanded) AS dem FROM so
      WHERE week_start_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-23' GROUP BY 1, 2),
r AS (SELECT sku, date_trunc('week', received_date)::DATE AS wk, sum(qty_ordered) AS rec FROM po
      WHERE received_date IS NOT NULL AND date_trunc('week', received_date) BETWEEN DATE '2024-01-01' AND DATE '2024-12-23'
      GROUP BY 1, 2),
f AS (SELECT cal.sku, cal.k, cal.starting_stock, coalesce(d.dem, 0) AS dem, coalesce(r.rec, 0) AS rec
      FROM cal LEFT JOIN d ON cal.sku = d.sku AND d.wk = DATE '2024-01-01' + (7 * cal.k)::INTEGER
      LEFT JOIN r ON cal.sku = r.sku AND r.wk = DATE '2024-01-01' + (7 * cal.k)::INTEGER),
led AS (SELECT sku, k, greatest(0, starting_stock::BIGINT + rec - dem) AS stock, dem,
          greatest(0, dem - (starting_stock::BIGINT + rec)) AS lost FROM f WHERE k = 0
        UNION ALL
        SELECT f.sku, f.k, greatest(0, led.stock + f.rec - f.dem), f.dem, greatest(0, f.dem - (led.stock + f.rec))
        FROM led JOIN f ON f.sku = led.sku AND f.k = led.k + 1)"""

INVENTORY_LEDGER_SQL = f"""{_cte("products", "sales_orders", "purchase_orders").replace("WITH ", "WITH RECURSIVE ", 1)},
{LEDGER_BY_RECURRENCE}
SELECT sku, DATE '2024-01-01' + (7 * k)::INTEGER AS week_start_date, dem::BIGINT AS qty_demanded,
  (dem - lost)::BIGINT AS qty_fulfilled, CAST(CASE WHEN lost > 0 THEN 1 ELSE 0 END AS INTEGER) AS stockout_flag,
  stock::BIGINT AS ending_stock
FROM led"""

WAREHOUSE_WEEKLY_STOCK_COVER_SQL = f"""{_cte("products", "sales_orders", "purchase_orders").replace("WITH ", "WITH RECURSIVE ", 1)},
{LEDGER_BY_RECURRENCE},
g AS (SELECT p.warehouse_id, DATE '2024-01-01' + (7 * led.k)::INTEGER AS week_start_date, sum(led.stock) AS stock, sum(led.dem) AS demand
      FROM led JOIN p ON led.sku = p.sku WHERE p.warehouse_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(demand) OVER w AS dsum, count(*) OVER w AS n FROM g
      WINDOW w AS (PARTITION BY warehouse_id ORDER BY week_start_date RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW))
SELECT warehouse_id, week_start_date, stock::BIGINT AS ending_stock, demand::BIGINT AS qty_demanded,
  {_r("stock * n", "dsum", 2, "DECIMAL(20,2)")} AS weeks_of_cover
FROM t"""

DRAFT_PURCHASE_ORDERS_SQL = f"""WITH rop AS ({REORDER_POINTS_SQL}),
cs AS (SELECT DISTINCT * FROM sales_orders QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY so_id)),
st AS (SELECT sku, ending_stock AS stock FROM cs WHERE week_start_date IS NOT NULL AND ending_stock IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY sku ORDER BY week_start_date DESC, so_id DESC) = 1),
cp AS (SELECT DISTINCT * FROM purchase_orders QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY po_id)),
oo AS (SELECT sku, sum(qty_ordered) AS q FROM cp
       WHERE order_date <= DATE '2024-12-31' AND (received_date IS NULL OR received_date > DATE '2024-12-31') GROUP BY sku),
x AS (SELECT p.sku, p.supplier_id, st.stock, coalesce(oo.q, 0)::BIGINT AS q, rop.reorder_point AS r, greatest(coalesce(p.std_order_qty, 1), 1) AS lot
      FROM products p JOIN st ON st.sku = p.sku JOIN rop ON rop.sku = p.sku LEFT JOIN oo ON oo.sku = p.sku)
SELECT sku, supplier_id, stock AS latest_stock, q AS on_order, r AS reorder_point,
  CAST(greatest(ceil((r - stock - q)::DOUBLE / lot), 1) * lot AS DECIMAL(22,0)) AS order_qty
FROM x WHERE r IS NOT NULL AND stock + q <= r"""
