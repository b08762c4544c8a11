"""What suppliers have billed, what is still owed to them, and what products
earn at the prices paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import round_ratio, units
from stocklens.functions.sqltext import cents, ratio as _r, typed_cte as _cte
from stocklens.functions.versions import current_versions
from stocklens.operators.replenishment import LEDGER_BY_RECURRENCE, inventory_ledger

#: The last day of each month of the year that the tables cover.
MONTH_ENDS = tuple(dt.date(2024 + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for month in range(1, 13))


def _amount() -> Column:
    """An invoice's amount; null if its quantity or unit cost is."""
    return F.col("qty_invoiced").cast("decimal(10,0)") * F.col("unit_cost")


def supplier_spend(invoices: DataFrame) -> DataFrame:
    """Invoices, units and spend per supplier, and its share of all spend.

    Credit notes carry negative quantities and reduce both figures. Invoices
    without a supplier form a group of their own.
    """
    per = invoices.groupBy("supplier_id").agg(
        F.count("*").alias("invoices"), F.coalesce(F.sum(F.col("qty_invoiced").cast("bigint")), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(_amount()), F.lit(0)).cast("decimal(24,2)").alias("spend"),
    )
    everything = invoices.agg(F.coalesce(F.sum(_amount()), F.lit(0)).cast("decimal(24,2)").alias("total")).scalar()
    share = round_ratio(units("spend", 2) * 100, units("total", 2), 2, "decimal(20,2)")
    return per.withColumn("total", everything).withColumn("spend_share_pct", share).drop("total")


def received_not_invoiced(purchase_orders: DataFrame, invoices: DataFrame, month_ends: tuple[dt.date, ...] = MONTH_ENDS) -> DataFrame:
    """What was owed at each month end for goods received but not yet billed.

    An order's units are unbilled until invoices, from whichever supplier, bill
    them; credit notes don't make them unbilled again. They are valued at what
    the latest invoice for the same SKU charged by then, and counted as
    ``unpriced_units`` if there was none.

    Both the units billed and the latest price at every month end come from one
    grouped pass each, so no row is repeated for each month before it is summed.
    """
    orders = current_versions(purchase_orders, "po_id").select("po_id", "sku", "supplier_id", "received_date", F.col("qty_ordered").cast("bigint").alias("ordered"))
    dated = invoices.where("po_id is not null and invoice_date is not null")
    by = lambda day, value: F.when(F.col("invoice_date") <= F.lit(day), value)

    positive = F.when(F.col("qty_invoiced") > 0, F.col("qty_invoiced").cast("bigint"))
    billed = dated.groupBy("po_id").agg(F.array(*[F.coalesce(F.sum(by(day, positive)), F.lit(0)) for day in month_ends]).alias("billed"))
    received = orders.where("received_date is not null and ordered > 0").join(billed, "po_id", "left")
    each = F.explode(F.array(*[
        F.struct(F.lit(day).alias("month_end"), F.when(F.col("received_date") <= F.lit(day), F.col("ordered") - F.coalesce(F.get("billed", F.lit(i)), F.lit(0))).alias("units"))
        for i, day in enumerate(month_ends)
    ])).alias("open")
    unbilled = received.select("sku", "supplier_id", each).select("sku", "supplier_id", "open.*").where("units > 0")
    per_sku = unbilled.groupBy("month_end", "supplier_id", "sku").agg(F.count("*").alias("orders"), F.sum("units").alias("units"))

    priced = dated.where("unit_cost is not null").join(orders.where("sku is not null").select("po_id", "sku"), "po_id")
    latest = priced.groupBy("sku").agg(*[F.max(by(day, F.struct("invoice_date", "invoice_id", "unit_cost"))).alias(f"at_{i}") for i, day in enumerate(month_ends)])
    prices = latest.select("sku", F.explode(F.array(*[
        F.struct(F.lit(day).alias("month_end"), F.col(f"at_{i}.unit_cost").alias("unit_cost")) for i, day in enumerate(month_ends)
    ])).alias("price")).select("sku", "price.*")

    return per_sku.join(prices, ["month_end", "sku"], "left").groupBy("month_end", "supplier_id").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("units").cast("decimal(12,0)") * F.col("unit_cost")), F.lit(0)).cast("decimal(24,2)").alias("amount_owed"),
        F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("units"))), F.lit(0)).cast("bigint").alias("unpriced_units"),
    )


def product_profit(products: DataFrame, sales: DataFrame, purchase_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Profit of each product on the units sold, at the mean price paid for it,
    and its return on the stock held over the year.

    Every figure is one ratio of whole numbers, so it is rounded only once. A
    product that was never billed, or lacks a price, has no profit figure; one
    without stock has no return.
    """
    sold = current_versions(sales, "so_id").groupBy("sku").agg(F.sum(F.col("qty_fulfilled").cast("bigint")).alias("sold"))
    per_order = invoices.where("po_id is not null and qty_invoiced > 0 and unit_cost is not null").groupBy("po_id").agg(
        F.sum(F.col("qty_invoiced").cast("bigint")).alias("billed"), F.sum(_amount()).alias("paid")
    )
    paid = per_order.join(current_versions(purchase_orders, "po_id").select("po_id", "sku"), "po_id").groupBy("sku").agg(
        F.sum("billed").alias("billed"), F.sum("paid").cast("decimal(30,2)").alias("paid")
    )
    stock = inventory_ledger(products, sales, purchase_orders).groupBy("sku").agg(F.count("*").alias("weeks"), F.sum("ending_stock").alias("stock"))
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    rows = products.select("sku", "price").join(sold, "sku", "left").join(paid, "sku", "left").join(stock, "sku", "left")
    rows = rows.withColumn("units_sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
    # In cents, times the units billed.
    gain = whole("units_sold") * (units("price", 2) * whole("billed") - units("paid", 2))
    return rows.select(
        "sku", "units_sold", round_ratio(units("paid", 2), whole("billed"), 2, "decimal(20,2)", num_scale=2).alias("avg_unit_cost"),
        round_ratio(gain, whole("billed"), 2, "decimal(24,2)", num_scale=2).alias("profit"),
        round_ratio(gain * whole("weeks"), units("paid", 2) * whole("stock"), 2, "decimal(24,2)").alias("return_on_stock"),
    )


_CURRENT_PO = "cp AS (SELECT DISTINCT * FROM po QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY po_id))"

SUPPLIER_SPEND_SQL = f"""{_cte("supplier_invoices")},
g AS (SELECT supplier_id, count(*) AS invoices, coalesce(sum(qty_invoiced), 0)::BIGINT AS units, coalesce(sum(qty_invoiced * unit_cost), 0) AS spend FROM si GROUP BY supplier_id)
SELECT supplier_id, invoices, units, CAST(spend AS DECIMAL(24,2)) AS spend,
  {_r(f"100 * {cents('spend')}", cents("(SELECT sum(spend) FROM g)"), 2, "DECIMAL(20,2)")} AS spend_share_pct FROM g"""

RECEIVED_NOT_INVOICED_SQL = f"""{_cte("purchase_orders", "supplier_invoices")},
{_CURRENT_PO},
m AS (SELECT (DATE '2024-01-01' + to_months(k::INTEGER) - INTERVAL 1 DAY)::DATE AS month_end FROM range(1, 13) r(k)),
u AS (SELECT m.month_end, cp.po_id, cp.sku, cp.supplier_id,
        any_value(cp.qty_ordered) - coalesce(sum(si.qty_invoiced) FILTER (WHERE si.qty_invoiced > 0), 0) AS units
      FROM m JOIN cp ON cp.received_date <= m.month_end LEFT JOIN si ON si.po_id = cp.po_id AND si.invoice_date <= m.month_end GROUP BY ALL),
c AS (SELECT m.month_end, cp.sku, si.unit_cost FROM m JOIN si ON si.invoice_date <= m.month_end AND si.unit_cost IS NOT NULL
      JOIN cp ON cp.po_id = si.po_id AND cp.sku IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY m.month_end, cp.sku ORDER BY si.invoice_date DESC, si.invoice_id DESC) = 1)
SELECT u.month_end, u.supplier_id, count(*) AS orders, sum(u.units)::BIGINT AS units, CAST(coalesce(sum(u.units * c.unit_cost), 0) AS DECIMAL(24,2)) AS amount_owed,
  coalesce(sum(u.units) FILTER (WHERE c.unit_cost IS NULL), 0)::BIGINT AS unpriced_units
FROM u LEFT JOIN c ON c.month_end = u.month_end AND c.sku = u.sku WHERE u.units > 0 GROUP BY u.month_end, u.supplier_id"""

PRODUCT_PROFIT_SQL = f"""{_cte("products", "sales_orders", "purchase_orders", "supplier_invoices").replace("WITH ", "WITH RECURSIVE ", 1)},
{LEDGER_BY_RECURRENCE},
{_CURRENT_PO},
s AS (SELECT sku, sum(qty_fulfilled) AS sold FROM (SELECT DISTINCT * FROM so QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY so_id)) GROUP BY sku),
b AS (SELECT cp.sku, sum(si.qty_invoiced) AS q, sum(si.qty_invoiced * si.unit_cost) AS paid FROM si JOIN cp ON cp.po_id = si.po_id
      WHERE si.qty_invoiced > 0 AND si.unit_cost IS NOT NULL GROUP BY cp.sku),
h AS (SELECT sku, sum(stock) AS stock FROM led GROUP BY sku),
x AS (SELECT p.sku, coalesce(s.sold, 0) AS sold, b.q, {cents("b.paid")} AS paid, h.stock, coalesce(s.sold, 0) * ({cents("p.price")} * b.q - {cents("b.paid")}) AS gain
      FROM p LEFT JOIN s ON s.sku = p.sku LEFT JOIN b ON b.sku = p.sku LEFT JOIN h ON h.sku = p.sku)
SELECT sku, sold::BIGINT AS units_sold, {_r("paid", "q", 2, "DECIMAL(20,2)", 2)} AS avg_unit_cost, {_r("gain", "q", 2, "DECIMAL(24,2)", 2)} AS profit,
  {_r("gain * 52", "paid * stock", 2, "DECIMAL(24,2)")} AS return_on_stock FROM x"""
