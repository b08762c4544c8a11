"""What late and missing deliveries cost in lost sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import lost_units
from stocklens.functions.sqltext import typed_cte as _cte
from stocklens.functions.versions import current_versions
from stocklens.operators.replenishment import YEAR_START


def charged_lost_sales(sales: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every lost sale with the overdue order it is charged to, if any.

    A current sales record with unmet demand is lost. An order is overdue at a
    week's start if it was due before and arrives on that day or later. Of
    the overdue orders of the SKU, the one due first is charged, then the one
    with the smallest number.

    Which order is charged depends on SKU and week alone. So orders are spread
    over the calendar weeks in which they are overdue, meet the few different
    weeks in which a SKU lost sales, and only then the sales themselves.
    """
    lost = current_versions(sales, "so_id").withColumn("units_lost", lost_units())
    lost = lost.where((F.col("units_lost") > 0) & F.col("sku").isNotNull() & F.col("week_start_date").isNotNull())
    lost = lost.select("so_id", "sku", "week_start_date", "units_lost")
    weeks = lost.select("sku", "week_start_date", F.trunc("week_start_date", "week").alias("calendar_week")).distinct()

    due = F.date_add("order_date", F.col("promised_lead_time_days")).alias("due")
    orders = current_versions(purchase_orders, "po_id").select("po_id", "sku", "supplier_id", "received_date", due).where("due < received_date")
    first, last = lost.agg(F.min("week_start_date"), F.max("week_start_date")).first()
    start = F.greatest(F.trunc("due", "week"), F.trunc(F.lit(first).cast("date"), "week"))
    end = F.trunc(F.least(F.col("received_date"), F.lit(last).cast("date")), "week")
    overdue = orders.withColumns({"start": start, "end": end}).where("start <= end")
    overdue = overdue.withColumn("calendar_week", F.explode(F.expr("sequence(start, end, INTERVAL 7 DAYS)")))
    charged = (
        weeks.join(overdue, ["sku", "calendar_week"])
        .where("due < week_start_date and week_start_date <= received_date")
        .groupBy("sku", "week_start_date")
        .agg(F.min(F.struct("due", "po_id", "supplier_id")).alias("order"))
        .select("sku", "week_start_date", "order.po_id", "order.supplier_id")
    )
    return lost.join(charged, ["sku", "week_start_date"], "left").select("so_id", "sku", "week_start_date", "units_lost", "po_id", "supplier_id")


def late_delivery_lost_sales(charged: DataFrame, products: DataFrame) -> DataFrame:
    """Lost sales, units and revenue per supplier of the charged orders, from
    the result of ``charged_lost_sales``."""
    per_sku = charged.where("po_id is not null").groupBy("supplier_id", "sku").agg(F.count("*").alias("lost_sales"), F.sum("units_lost").alias("units_lost"))
    revenue = F.col("units_lost").cast("decimal(18,0)") * F.coalesce("price", F.lit(0).cast("decimal(10,2)"))
    return per_sku.join(products.select("sku", "price"), "sku", "left").groupBy("supplier_id").agg(
        F.sum("lost_sales").cast("bigint").alias("lost_sales"), F.sum("units_lost").cast("bigint").alias("units_lost"), F.sum(revenue).cast("decimal(24,2)").alias("revenue_lost")
    )


def supplier_outage_impact(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame,
                           start: dt.date = YEAR_START, weeks: int = 52) -> DataFrame:
    """What a full outage of each supplier would have cost: products hit, and
    units and revenue lost beyond those lost anyway.

    With S the opening stock plus all receipts minus all demand up to a week,
    the year's lost demand is max(0, -(least S)). Leaving out a supplier takes
    its receipts so far off S. So a scenario needs the ``weeks`` values of S
    of one product and the receipts of one supplier, and only pairs of both
    that exist are looked at.
    """
    week = lambda day: F.expr(f"int(datediff({day}, DATE '{start}') div 7)").alias("week")
    in_year = lambda day: F.datediff(day, F.lit(start)).between(0, 7 * weeks - 1)
    units = lambda c: F.sum(F.col(c).cast("bigint"))
    demand = sales.where(in_year("week_start_date") & (F.dayofweek("week_start_date") == F.dayofweek(F.lit(start))))
    demand = demand.groupBy("sku", week("week_start_date")).agg((-units("qty_demanded")).alias("change"))
    receipts = purchase_orders.where(in_year("received_date")).groupBy("sku", "supplier_id", week("received_date")).agg(units("qty_ordered").alias("change"))

    def so_far(entries: str) -> str:
        """For each week the sum of all ``entries`` (week, change) up to it."""
        return f"transform(sequence(0, {weeks - 1}), w -> aggregate({entries}, 0L, (s, e) -> s + if(e.week <= w, coalesce(e.change, 0L), 0L)))"

    changes = receipts.groupBy("sku", "week").agg(F.sum("change").alias("change")).unionByName(demand)
    entries = F.collect_list(F.struct("week", "change")).alias("entries")  # at most two for each week
    stock = products.where("starting_stock is not null").select("sku", "starting_stock", "price").join(changes.groupBy("sku").agg(entries), "sku")
    stock = stock.select("sku", "price", "starting_stock", F.expr(so_far("entries")).alias("balance"))
    without = receipts.where("supplier_id is not null").groupBy("sku", "supplier_id").agg(entries)
    replayed = stock.join(without.select("sku", "supplier_id", F.expr(so_far("entries")).alias("missing")), "sku")
    lost = lambda balance: f"greatest(0L, -(starting_stock + array_min({balance})))"
    extra = F.expr(f"{lost('zip_with(balance, missing, (b, m) -> b - m)')} - {lost('balance')}").alias("extra")
    hit = replayed.select("supplier_id", extra, F.coalesce("price", F.lit(0).cast("decimal(10,2)")).alias("price")).where("extra <> 0")
    impact = hit.groupBy("supplier_id").agg(
        F.count_if(F.col("extra") > 0).alias("skus_hit"), F.sum("extra").alias("extra_units_lost"), F.sum(F.col("extra").cast("decimal(18,0)") * F.col("price")).alias("extra_revenue_lost")
    )
    everyone = purchase_orders.where("supplier_id is not null").select("supplier_id").distinct()
    return everyone.join(impact, "supplier_id", "left").select(
        "supplier_id", F.coalesce("skus_hit", F.lit(0)).cast("bigint").alias("skus_hit"), F.coalesce("extra_units_lost", F.lit(0)).cast("bigint").alias("extra_units_lost"),
        F.coalesce("extra_revenue_lost", F.lit(0)).cast("decimal(24,2)").alias("extra_revenue_lost"),
    )


_CURRENT = """cs AS (SELECT DISTINCT * FROM so QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY so_id)),
cp AS (SELECT DISTINCT * FROM po QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY po_id))"""

LATE_DELIVERY_LOST_SALES_SQL = f"""{_cte("products", "sales_orders", "purchase_orders")},
{_CURRENT},
l AS (SELECT so_id, sku, week_start_date AS wk, qty_demanded - qty_fulfilled AS u FROM cs WHERE qty_demanded - qty_fulfilled > 0),
m AS (SELECT l.so_id, l.sku, l.u, cp.supplier_id,
        row_number() OVER (PARTITION BY l.so_id ORDER BY cp.order_date + cp.promised_lead_time_days, cp.po_id) AS k
      FROM l JOIN cp ON cp.sku = l.sku AND cp.order_date + cp.promised_lead_time_days < l.wk AND cp.received_date >= l.wk)
SELECT m.supplier_id, count(*) AS lost_sales, sum(m.u)::BIGINT AS units_lost, CAST(sum(m.u * coalesce(p.price, 0)) AS DECIMAL(24,2)) AS revenue_lost
FROM m LEFT JOIN p ON p.sku = m.sku WHERE k = 1 GROUP BY m.supplier_id"""

# Every scenario by the recurrence of the stock ledger, one week at a time.
SUPPLIER_OUTAGE_IMPACT_SQL = f"""{_cte("products", "sales_orders", "purchase_orders").replace("WITH ", "WITH RECURSIVE ", 1)},
d AS (SELECT sku, (week_start_date - DATE '2024-01-01') // 7 AS k, sum(qty_demanded) AS dem FROM so
      WHERE week_start_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-23' GROUP BY 1, 2),
r AS (SELECT sku, supplier_id, (received_date - DATE '2024-01-01') // 7 AS k, sum(qty_ordered) AS rec FROM po
      WHERE received_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-29' GROUP BY 1, 2, 3),
t AS (SELECT sku, k, sum(rec) AS rec FROM r GROUP BY 1, 2),
sc AS (SELECT DISTINCT sku, supplier_id FROM r WHERE supplier_id IS NOT NULL UNION ALL SELECT DISTINCT sku, NULL FROM r),
f AS (SELECT sc.sku, sc.supplier_id, p.starting_stock, p.price, w.k,
        coalesce(t.rec, 0) - coalesce(r.rec, 0) - coalesce(d.dem, 0) AS net
      FROM sc JOIN p ON p.sku = sc.sku AND p.starting_stock IS NOT NULL CROSS JOIN range(52) w(k)
      LEFT JOIN t ON t.sku = sc.sku AND t.k = w.k LEFT JOIN d ON d.sku = sc.sku AND d.k = w.k
      LEFT JOIN r ON r.sku = sc.sku AND r.supplier_id = sc.supplier_id AND r.k = w.k),
led AS (SELECT sku, supplier_id, price, k, greatest(0, starting_stock + net) AS stock, greatest(0, -(starting_stock + net)) AS lost FROM f WHERE k = 0
        UNION ALL
        SELECT f.sku, f.supplier_id, f.price, f.k, greatest(0, led.stock + f.net), led.lost + greatest(0, -(led.stock + f.net))
        FROM led JOIN f ON f.sku = led.sku AND f.supplier_id IS NOT DISTINCT FROM led.supplier_id AND f.k = led.k + 1),
e AS (SELECT a.supplier_id, a.lost - b.lost AS extra, a.price FROM led a JOIN led b ON a.sku = b.sku AND b.supplier_id IS NULL AND b.k = 51
      WHERE a.k = 51 AND a.supplier_id IS NOT NULL)
SELECT s.supplier_id, count(*) FILTER (WHERE extra > 0) AS skus_hit, coalesce(sum(extra), 0)::BIGINT AS extra_units_lost,
  CAST(coalesce(sum(extra * coalesce(price, 0)), 0) AS DECIMAL(24,2)) AS extra_revenue_lost
FROM (SELECT DISTINCT supplier_id FROM po WHERE supplier_id IS NOT NULL) s LEFT JOIN e ON e.supplier_id = s.supplier_id GROUP BY s.supplier_id"""
