"""Supplier invoices: matching them to orders, and what stock has cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.ordering import SortKey, positions_within
from stocklens.functions.sqltext import typed_cte as _cte
from stocklens.functions.versions import current_versions
from stocklens.operators.replenishment import latest_stock


def invoice_matching(invoices: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every invoice with its amount and whether it can be paid.

    ``status`` is the first that applies: no order, wrong supplier, incomplete
    (no date or amount), not received, overbilled, payable. An invoice is
    overbilled if it and all earlier ones of its order bill more than was
    ordered. Only invoices that have an order are summed up that way, so the
    many without an order number never come together in one task.
    """
    orders = current_versions(purchase_orders, "po_id").select("po_id", F.col("supplier_id").alias("ordered_from"), "received_date", "qty_ordered", F.lit(True).alias("known"))
    matched = invoices.where("po_id is not null").join(orders, "po_id", "left")
    so_far = Window.partitionBy("po_id").orderBy(F.col("invoice_date").asc_nulls_last(), "invoice_id")
    with_order = matched.where("known").withColumn("billed", F.sum(F.col("qty_invoiced").cast("bigint")).over(so_far))
    amount = (F.col("qty_invoiced").cast("decimal(10,0)") * F.col("unit_cost")).cast("decimal(24,2)")
    status = (
        F.when(~F.coalesce(F.col("supplier_id") == F.col("ordered_from"), F.lit(False)), "wrong supplier")
        .when(F.col("invoice_date").isNull() | amount.isNull(), "incomplete")
        .when(F.col("received_date").isNull() | (F.col("received_date") > F.col("invoice_date")), "not received")
        .when((F.col("qty_invoiced") > 0) & (F.col("billed") > F.col("qty_ordered")), "overbilled")
        .otherwise("payable")
    )
    columns = ["invoice_id", "po_id", "supplier_id", amount.alias("amount")]
    without = matched.where("known is null").select(invoices.columns).unionByName(invoices.where("po_id is null"))
    return with_order.select(*columns, status.alias("status")).unionByName(without.select(*columns, F.lit("no order").alias("status")))


def fifo_inventory_valuation(sales: DataFrame, purchase_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """What the stock on hand has cost, first in, first out, and how old it is.

    What is left of a SKU was received last. Going back from the latest
    receipt, orders supply the stock until it is covered, the last one in
    part. Units of orders that no invoice prices, and units that no receipt
    covers, are ``unpriced_units`` and add no value.
    """
    stock = latest_stock(sales).where("latest_stock > 0 and sku is not null")
    received = current_versions(purchase_orders, "po_id").where("qty_ordered > 0 and received_date is not null").select("sku", "po_id", "received_date", "qty_ordered")
    received = received.join(stock, "sku").where(F.col("received_date") <= F.date_add("last_week", 6))
    latest_first = positions_within(
        received, ["sku"], SortKey("received_date", ascending=False), [SortKey("po_id", ascending=False)], {"units_since": F.col("qty_ordered")}
    )
    missing = F.col("latest_stock") - (F.col("units_since") - F.col("qty_ordered"))
    used = latest_first.withColumn("units", F.least(missing, F.col("qty_ordered")).cast("bigint")).where("units > 0").select("sku", "po_id", "received_date", "units")
    cost = invoices.where("po_id is not null and unit_cost is not null").groupBy("po_id").agg(F.min(F.struct("invoice_id", "unit_cost"))["unit_cost"].alias("unit_cost"))
    value = F.sum(F.col("units").cast("decimal(12,0)") * F.col("unit_cost"))
    layers = used.join(cost, "po_id", "left").groupBy("sku").agg(
        value.alias("value"), F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("units"))).alias("priced"), F.min("received_date").alias("oldest_receipt")
    )
    return stock.join(layers, "sku", "left").select(
        "sku", F.col("latest_stock").cast("bigint").alias("units_on_hand"), F.coalesce("value", F.lit(0)).cast("decimal(24,2)").alias("stock_value"),
        (F.col("latest_stock") - F.coalesce("priced", F.lit(0))).cast("bigint").alias("unpriced_units"), "oldest_receipt",
    )


_CURRENT_PO = "cp AS (SELECT DISTINCT * FROM po QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY po_id))"

INVOICE_MATCHING_SQL = f"""{_cte("purchase_orders", "supplier_invoices")},
{_CURRENT_PO},
b AS (SELECT *, qty_invoiced * unit_cost AS amount,
        sum(qty_invoiced) OVER (PARTITION BY po_id ORDER BY invoice_date NULLS LAST, invoice_id) AS billed FROM si)
SELECT b.invoice_id, b.po_id, b.supplier_id, CAST(b.amount AS DECIMAL(24,2)) AS amount,
  CASE WHEN cp.po_id IS NULL THEN 'no order'
       WHEN b.supplier_id IS NULL OR cp.supplier_id IS NULL OR b.supplier_id <> cp.supplier_id THEN 'wrong supplier'
       WHEN b.invoice_date IS NULL OR b.amount IS NULL THEN 'incomplete'
       WHEN cp.received_date IS NULL OR cp.received_date > b.invoice_date THEN 'not received'
       WHEN b.qty_invoiced > 0 AND b.billed > cp.qty_ordered THEN 'overbilled' ELSE 'payable' END AS status
FROM b LEFT JOIN cp ON b.po_id = cp.po_id"""

FIFO_INVENTORY_VALUATION_SQL = f"""{_cte("sales_orders", "purchase_orders", "supplier_invoices")},
{_CURRENT_PO},
cs AS (SELECT DISTINCT * FROM so QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY so_id)),
s AS (SELECT sku, week_start_date AS wk, ending_stock AS stock FROM cs WHERE week_start_date IS NOT NULL AND ending_stock IS NOT NULL AND sku IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sku ORDER BY week_start_date DESC, so_id DESC) = 1),
r AS (SELECT s.sku, s.stock, cp.po_id, cp.received_date, cp.qty_ordered,
        sum(cp.qty_ordered) OVER (PARTITION BY s.sku ORDER BY cp.received_date DESC, cp.po_id DESC) AS upto
      FROM s JOIN cp ON cp.sku = s.sku AND cp.qty_ordered > 0 AND cp.received_date <= s.wk + 6 WHERE s.stock > 0),
i AS (SELECT po_id, unit_cost FROM si WHERE unit_cost IS NOT NULL QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY invoice_id) = 1),
u AS (SELECT r.sku, r.received_date, least(r.qty_ordered, r.stock - (r.upto - r.qty_ordered)) AS units, i.unit_cost
      FROM r LEFT JOIN i ON i.po_id = r.po_id WHERE r.stock > r.upto - r.qty_ordered),
g AS (SELECT sku, sum(units * unit_cost) AS value, sum(units) FILTER (WHERE unit_cost IS NOT NULL) AS priced, min(received_date) AS oldest FROM u GROUP BY sku)
SELECT s.sku, s.stock::BIGINT AS units_on_hand, CAST(coalesce(g.value, 0) AS DECIMAL(24,2)) AS stock_value,
  (s.stock - coalesce(g.priced, 0))::BIGINT AS unpriced_units, g.oldest AS oldest_receipt
FROM s LEFT JOIN g ON g.sku = s.sku WHERE s.stock > 0"""
