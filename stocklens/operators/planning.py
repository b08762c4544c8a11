"""Stock planning: stock that was never needed, safety stock for erratic
suppliers, and what runs out next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import round_ratio, sample_stddev, units
from stocklens.functions.ordering import null_safe_join
from stocklens.functions.sqltext import cents, ratio as _r, stddev as _sd, typed_cte as _cte
from stocklens.functions.versions import current_versions
from stocklens.operators.replenishment import LEDGER_BY_RECURRENCE, YEAR_START, demand_and_lead_times, inventory_ledger
from stocklens.operators.suppliers import lead_time_percentiles, open_purchase_orders

LEDGER_WEEKS = 52


def excess_stock(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Stock that a product could have started the year without, losing no
    further sale, and the cash it tied up.

    Starting lower by some units lowers the ledger by as many in every week
    until one runs out, so the excess is the lowest stock of the year.
    """
    lowest = inventory_ledger(products, sales, purchase_orders).groupBy("sku").agg(F.min("ending_stock").alias("lowest"))
    rows = products.select("sku", "warehouse_id", "starting_stock", "manufacturing_costs").join(lowest, "sku")
    rows = rows.withColumn("excess_units", F.least(F.col("starting_stock").cast("bigint"), "lowest")).where("excess_units > 0")
    value = (F.col("excess_units").cast("decimal(12,0)") * F.col("manufacturing_costs")).cast("decimal(24,2)")
    return rows.select("sku", "warehouse_id", "excess_units", value.alias("excess_value"))


def supplier_buffer_stock(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame, z: float = 1.65) -> DataFrame:
    """Safety stock that each supplier's erratic lead times call for, beyond
    what ``reorder_points`` sets aside for erratic demand.

    With d the mean weekly demand, s its deviation, L the mean lead time and v
    its deviation in weeks, demand during the lead time varies by
    sqrt(max(L, 1) * s^2 + d^2 * v^2); safety stock is ``z`` times that.
    """
    known = demand_and_lead_times(sales, purchase_orders).where("demand_n > 0 and lt_n > 0")
    v = F.coalesce(sample_stddev(F.col("lt_n"), F.col("lt_sum"), F.col("lt_sq")), F.lit(0.0)) / 7
    s, d, weeks = F.col("demand_sd"), F.col("mean_demand"), F.greatest("lead_weeks", F.lit(1.0))
    safety = F.round(F.lit(z) * s * F.sqrt(weeks), 0).cast("decimal(18,0)")
    both = F.round(F.lit(z) * F.sqrt(weeks * s * s + d * d * v * v), 0).cast("decimal(18,0)")
    # The two roots may differ in their last bit where lead times don't vary.
    stock = known.select("sku", safety.alias("safety"), F.when(v == 0, safety).otherwise(F.greatest(both, safety)).alias("needed"))
    rows = products.select("sku", "supplier_id", F.coalesce("manufacturing_costs", F.lit(0).cast("decimal(10,2)")).alias("cost")).join(stock, "sku")
    extra = F.col("needed") - F.col("safety")
    return rows.groupBy("supplier_id").agg(
        F.count("*").alias("skus"), F.sum("safety").cast("bigint").alias("safety_stock"), F.sum(extra).cast("bigint").alias("extra_units"),
        F.sum(extra.cast("decimal(18,0)") * F.col("cost")).cast("decimal(24,2)").alias("extra_value"),
    )


def expected_receipts(purchase_orders: DataFrame, start: dt.date) -> DataFrame:
    """Orders open the day before ``start`` with the day by which they can be
    relied on: nine in ten orders of their supplier took no longer. Orders past
    that day, or without one, are left out."""
    quantities = current_versions(purchase_orders, "po_id").select("po_id", "qty_ordered")
    waiting = open_purchase_orders(purchase_orders, start - dt.timedelta(days=1)).select("po_id", "sku", "supplier_id", "order_date").join(quantities, "po_id")
    due = null_safe_join(waiting, lead_time_percentiles(purchase_orders).select("supplier_id", "p90_days"), ["supplier_id"])
    return due.withColumn("expected", F.date_add("order_date", F.col("p90_days"))).where(F.col("expected") >= F.lit(start)).select("sku", "expected", "qty_ordered")


def stockout_outlook(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame, weeks: int = 8) -> DataFrame:
    """Products that will run out within ``weeks`` weeks after the ledger ends,
    when, and the sales at risk.

    Demand goes on at the mean of the last ``weeks`` weeks, and open orders
    arrive when they can be relied on. All stock is counted in parts of
    1 / ``weeks``, so the mean stays a whole number. As in the ledger, the
    demand lost so far is how far stock without a floor has ever been below 0.
    """
    start = YEAR_START + dt.timedelta(weeks=LEDGER_WEEKS)
    recent = F.col("week_start_date") >= F.lit(start - dt.timedelta(weeks=weeks))
    now = inventory_ledger(products, sales, purchase_orders, weeks=LEDGER_WEEKS).where(recent).groupBy("sku").agg(
        F.max_by("ending_stock", "week_start_date").alias("stock"), F.sum("qty_demanded").alias("demand")
    )
    mondays = [start + dt.timedelta(weeks=k) for k in range(weeks)]
    arrived = expected_receipts(purchase_orders, start).groupBy("sku").agg(*[
        F.sum(F.when(F.col("expected") < F.lit(monday + dt.timedelta(weeks=1)), F.col("qty_ordered").cast("bigint"))).alias(f"by_{k}") for k, monday in enumerate(mondays)
    ])
    balance = [(F.col("stock") + F.coalesce(f"by_{k}", F.lit(0))) * weeks - F.col("demand") * (k + 1) for k in range(weeks)]
    rows = products.select("sku", "price").join(now, "sku").join(arrived, "sku", "left").select(
        "sku", "price", (-F.least(*balance)).alias("lost"), F.coalesce(*[F.when(b < 0, F.lit(monday)) for b, monday in zip(balance, mondays, strict=True)]).alias("runs_out")
    )
    lost = F.col("lost").cast("decimal(38,0)")
    return rows.where("lost > 0").select(
        "sku", "runs_out", round_ratio(lost, F.lit(weeks), 3, "decimal(24,3)").alias("units_short"),
        round_ratio(lost * units("price", 2), F.lit(weeks), 2, "decimal(24,2)", num_scale=2).alias("revenue_at_risk"),
    )


_WITH_LEDGER = f"""{_cte("products", "sales_orders", "purchase_orders").replace("WITH ", "WITH RECURSIVE ", 1)},
{LEDGER_BY_RECURRENCE}"""

EXCESS_STOCK_SQL = f"""{_WITH_LEDGER},
x AS (SELECT p.sku, p.warehouse_id, p.manufacturing_costs AS cost, least(p.starting_stock, min(led.stock)) AS n FROM led JOIN p ON p.sku = led.sku
      GROUP BY p.sku, p.warehouse_id, p.manufacturing_costs, p.starting_stock)
SELECT sku, warehouse_id, n::BIGINT AS excess_units, CAST(n * cost AS DECIMAL(24,2)) AS excess_value FROM x WHERE n > 0"""

SUPPLIER_BUFFER_STOCK_SQL = f"""{_cte("products", "sales_orders", "purchase_orders")},
d AS (SELECT sku, avg(qty_demanded) AS d, coalesce({_sd("count(qty_demanded)", "sum(qty_demanded)", "sum(qty_demanded::BIGINT * qty_demanded)")}, 0) AS s
      FROM so GROUP BY sku),
l AS (SELECT sku, greatest(avg(actual_lead_time_days) / 7, 1) AS l, coalesce({_sd("count(actual_lead_time_days)", "sum(actual_lead_time_days)", "sum(actual_lead_time_days::BIGINT * actual_lead_time_days)")}, 0) / 7 AS v
      FROM po WHERE actual_lead_time_days IS NOT NULL GROUP BY sku),
x AS (SELECT p.supplier_id, coalesce(p.manufacturing_costs, 0) AS cost, round(1.65 * s * sqrt(l))::BIGINT AS safety,
        CASE WHEN v = 0 THEN round(1.65 * s * sqrt(l)) ELSE round(1.65 * sqrt(l * s * s + d * d * v * v)) END::BIGINT AS needed
      FROM p JOIN d ON d.sku = p.sku JOIN l ON l.sku = p.sku WHERE d.d IS NOT NULL)
SELECT supplier_id, count(*) AS skus, sum(safety)::BIGINT AS safety_stock, sum(needed - safety)::BIGINT AS extra_units,
  CAST(sum((needed - safety) * cost) AS DECIMAL(24,2)) AS extra_value FROM x GROUP BY supplier_id"""

# The eight weeks after the ledger by the ledger's own recurrence, in eighths of a unit.
STOCKOUT_OUTLOOK_SQL = f"""{_WITH_LEDGER},
cp AS (SELECT DISTINCT * FROM po QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY po_id)),
q AS (SELECT supplier_id, quantile_disc(actual_lead_time_days, 0.9) AS days FROM po WHERE actual_lead_time_days IS NOT NULL GROUP BY supplier_id),
e AS (SELECT cp.sku, cp.qty_ordered, (cp.order_date + q.days::INTEGER - DATE '2024-12-30') AS late
      FROM cp JOIN q ON q.supplier_id IS NOT DISTINCT FROM cp.supplier_id
      WHERE cp.order_date <= DATE '2024-12-29' AND (cp.received_date IS NULL OR cp.received_date > DATE '2024-12-29')),
a AS (SELECT sku, late // 7 AS k, sum(qty_ordered) AS rec FROM e WHERE late >= 0 GROUP BY 1, 2),
n AS (SELECT sku, max(stock) FILTER (WHERE k = 51) AS stock, sum(dem) FILTER (WHERE k >= 44) AS dem FROM led GROUP BY sku),
g AS (SELECT n.sku, n.stock, n.dem, w.k, 8 * coalesce(a.rec, 0) - n.dem AS net FROM n CROSS JOIN range(8) w(k) LEFT JOIN a ON a.sku = n.sku AND a.k = w.k),
o AS (SELECT sku, k, greatest(0, 8 * stock + net) AS stock, greatest(0, -(8 * stock + net)) AS lost FROM g WHERE k = 0
      UNION ALL
      SELECT g.sku, g.k, greatest(0, o.stock + g.net), greatest(0, -(o.stock + g.net)) FROM o JOIN g ON g.sku = o.sku AND g.k = o.k + 1),
t AS (SELECT sku, min(k) FILTER (WHERE lost > 0) AS k, sum(lost) AS lost FROM o GROUP BY sku HAVING sum(lost) > 0)
SELECT t.sku, DATE '2024-12-30' + (7 * t.k)::INTEGER AS runs_out, {_r("t.lost", "8", 3, "DECIMAL(24,3)")} AS units_short,
  {_r(f"t.lost * {cents('p.price')}", "8", 2, "DECIMAL(24,2)", 2)} AS revenue_at_risk FROM t JOIN p ON p.sku = t.sku"""
