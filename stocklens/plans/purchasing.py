"""Jobs on deliveries, invoices, orders and stock planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import deliveries, invoices, planning, replenishment, spending
from stocklens.plans.storage import run_dir, write_table
from stocklens.sources.tables import Tables


def late_delivery_lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write every lost sale with the order it is charged to, and return the
    losses per supplier."""
    t = Tables(spark, root)
    charged = deliveries.charged_lost_sales(t.sales_orders, t.purchase_orders)
    return deliveries.late_delivery_lost_sales(write_table(charged, f"{run_dir(spark, 'lost_sales')}/charged"), t.products)


def supplier_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return deliveries.supplier_outage_impact(t.products, t.sales_orders, t.purchase_orders)


def fifo_inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoices.fifo_inventory_valuation(t.sales_orders, t.purchase_orders, t.supplier_invoices)


def invoice_matching(spark: SparkSession, root: str) -> DataFrame:
    """Match all invoices, write those to pay to ``payable`` and the others
    with their reason to ``held``, and return both."""
    t, out = Tables(spark, root), run_dir(spark, "invoice_matching")
    # Written first, so that both tables are cut from one result.
    matched = write_table(invoices.invoice_matching(t.supplier_invoices, t.purchase_orders), f"{out}/matched")
    payable = write_table(matched.where("status = 'payable'").drop("status"), f"{out}/payable")
    held = write_table(matched.where("status <> 'payable'"), f"{out}/held")
    return payable.selectExpr("*", "'payable' as status").unionByName(held)


def draft_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines of the next orders, one folder ``orders/supplier_id=...``
    for each supplier and those without a known supplier to ``set_aside``, and
    return all lines."""
    t, out = Tables(spark, root), run_dir(spark, "draft_purchase_orders")
    lines = write_table(replenishment.draft_order_lines(t.products, t.sales_orders, t.purchase_orders), f"{out}/lines")
    known = t.suppliers.select("supplier_id").distinct()
    lines.join(known, "supplier_id", "left_semi").write.partitionBy("supplier_id").parquet(f"{out}/orders")
    write_table(lines.join(known, "supplier_id", "left_anti"), f"{out}/set_aside")
    return lines


def supplier_spend(spark: SparkSession, root: str) -> DataFrame:
    return spending.supplier_spend(Tables(spark, root).supplier_invoices)


def received_not_invoiced(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spending.received_not_invoiced(t.purchase_orders, t.supplier_invoices)


def product_profit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spending.product_profit(t.products, t.sales_orders, t.purchase_orders, t.supplier_invoices)


def excess_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.excess_stock(t.products, t.sales_orders, t.purchase_orders)


def supplier_buffer_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.supplier_buffer_stock(t.products, t.sales_orders, t.purchase_orders)


def stockout_outlook(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.stockout_outlook(t.products, t.sales_orders, t.purchase_orders)
