"""Read-only jobs over the six tables under one folder.

Each job reads the tables it needs through their declared types and hands
them to one operator. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import (
    catalog,
    demand,
    drivers,
    feeds,
    forecasting,
    labels,
    quality,
    replenishment,
    revisions,
    risk,
    segmentation,
    stockouts,
    suppliers,
    validation,
)
from stocklens.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Catalog
def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.inventory_snapshot(t.products, t.categories)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.category_revenue(t.products, t.categories)


def category_turnover(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.category_turnover(t.products, t.categories)


def shipping_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return catalog.shipping_efficiency(_t(spark, root).products)


def warehouse_inventory_value(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.warehouse_inventory_value(t.products, t.warehouses)


def supplier_concentration_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.supplier_concentration_by_category(t.products, t.categories)


# Segmentation
def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.abc_classification(_t(spark, root).products)


def abc_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.abc_tier_summary(_t(spark, root).products)


def abc_xyz_classification(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return segmentation.abc_xyz_classification(t.products, t.sales_orders)


def abc_xyz_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return segmentation.abc_xyz_matrix(t.products, t.sales_orders)


def revenue_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.revenue_quartiles(_t(spark, root).products)


def category_abc_mix(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return segmentation.category_abc_mix(t.products, t.categories)


def warehouse_abc_mix(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return segmentation.warehouse_abc_mix(t.products, t.warehouses)


# Checks
def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return validation.table_row_counts(Tables(spark, root, typed=False).all())


def orphan_po_skus(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.orphan_po_skus(t.purchase_orders, t.products)


def orphan_product_categories(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.orphan_product_categories(t.products, t.categories)


def orphan_product_suppliers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.orphan_product_suppliers(t.products, t.suppliers)


def orphan_product_warehouses(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.orphan_product_warehouses(t.products, t.warehouses)


def orphan_sales_skus(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.orphan_sales_skus(t.sales_orders, t.products)


def impossible_receipt_dates(spark: SparkSession, root: str) -> DataFrame:
    return validation.impossible_receipt_dates(_t(spark, root).purchase_orders)


def negative_stock(spark: SparkSession, root: str) -> DataFrame:
    return validation.negative_stock(_t(spark, root).sales_orders)


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.duplicate_fact_rows(t.purchase_orders, t.sales_orders)


def restated_records(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.restated_records(t.purchase_orders, t.sales_orders)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return validation.constraint_violations(_t(spark, root).all())


# Stockouts
def stockout_frequency(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.stockout_frequency(_t(spark, root).sales_orders)


def lost_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stockouts.lost_revenue(t.sales_orders, t.products, t.categories)


def lost_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stockouts.lost_revenue_by_category(t.sales_orders, t.products, t.categories)


def lost_revenue_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stockouts.lost_revenue_by_warehouse(t.sales_orders, t.products, t.warehouses)


def stockout_streaks(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.stockout_streaks(_t(spark, root).sales_orders)


def stockout_streaks_all(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.stockout_streaks_all(_t(spark, root).sales_orders)


def warehouse_stockouts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stockouts.warehouse_stockouts(t.sales_orders, t.products, t.warehouses)


def city_category_risk(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stockouts.city_category_risk(t.sales_orders, t.products, t.warehouses, t.categories)


def monthly_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.monthly_stockouts(_t(spark, root).sales_orders)


def monthly_stockout_change(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.monthly_stockout_change(_t(spark, root).sales_orders)


def weekly_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.weekly_stockouts(_t(spark, root).sales_orders)


# Replenishment
def reorder_points(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return replenishment.reorder_points(t.sales_orders, t.purchase_orders)


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return replenishment.reorder_alerts(t.sales_orders, t.purchase_orders)


def dead_stock_skus(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return replenishment.dead_stock_skus(t.products, t.sales_orders)


# Suppliers
def supplier_reliability(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.supplier_reliability(t.purchase_orders, t.suppliers)


def supplier_reliability_current(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.supplier_reliability_current(t.purchase_orders, t.suppliers)


def slowest_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.slowest_products(t.purchase_orders, t.suppliers)


def supplier_lead_time_trend(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.supplier_lead_time_trend(t.purchase_orders, t.suppliers)


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.supplier_scorecard(t.suppliers, t.products, t.purchase_orders)


def supplier_monthly_late_rate(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_monthly_late_rate(_t(spark, root).purchase_orders)


def lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.lead_time_percentiles(_t(spark, root).purchase_orders)


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.approx_lead_time_quantiles(_t(spark, root).purchase_orders)


def supplier_promise_drift(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_promise_drift(_t(spark, root).purchase_orders)


def sku_supplier_switches(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.sku_supplier_switches(_t(spark, root).purchase_orders)


def single_source_skus(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.single_source_skus(_t(spark, root).purchase_orders)


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.open_purchase_orders(_t(spark, root).purchase_orders)


def weekly_inbound_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return suppliers.weekly_inbound_by_warehouse(t.purchase_orders, t.products)


# Quality and risk
def defect_quartile_stockouts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.defect_quartile_stockouts(t.products, t.sales_orders)


def inspection_lead_time_spread(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.inspection_lead_time_spread(t.products, t.purchase_orders)


def sku_risk(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return risk.sku_risk(t.products, t.sales_orders, t.purchase_orders)


def sku_risk_current(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return risk.sku_risk_current(t.products, t.sales_orders, t.purchase_orders)


def sku_health_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return risk.sku_health_report(t.products, t.sales_orders, t.purchase_orders)


# Demand
def demand_volatility(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_volatility(_t(spark, root).sales_orders)


def week_over_week_demand_change(spark: SparkSession, root: str) -> DataFrame:
    return demand.week_over_week_demand_change(_t(spark, root).sales_orders)


def demand_anomaly_weeks(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_anomaly_weeks(_t(spark, root).sales_orders)


# Record versions
def sales_orders_current(spark: SparkSession, root: str) -> DataFrame:
    from stocklens.functions.versions import current_versions

    return current_versions(_t(spark, root).sales_orders, "so_id")


def purchase_orders_current(spark: SparkSession, root: str) -> DataFrame:
    from stocklens.functions.versions import current_versions

    return current_versions(_t(spark, root).purchase_orders, "po_id")


# Labels and feeds
def supplier_name_groups(spark: SparkSession, root: str) -> DataFrame:
    return labels.supplier_name_groups(_t(spark, root).suppliers)


def standardize_product_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.standardize_product_labels(_t(spark, root).products)


def feed_latency_report(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_latency_report(_t(spark, root).sales_orders)


def approx_distinct_skus_per_warehouse(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.approx_distinct_skus_per_warehouse(t.sales_orders, t.products)


def approx_top_lost_skus(spark: SparkSession, root: str) -> DataFrame:
    return feeds.approx_top_lost_skus(_t(spark, root).sales_orders)


def sampled_stockout_rate(spark: SparkSession, root: str) -> DataFrame:
    return feeds.sampled_stockout_rate(_t(spark, root).sales_orders)


def approx_abc_classification(spark: SparkSession, root: str) -> DataFrame:
    return feeds.approx_abc_classification(_t(spark, root).products)


def supplier_lead_time_ewma(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_lead_time_ewma(_t(spark, root).purchase_orders)


# Forecasts and models
def lead_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.lead_time_forecast(_t(spark, root).purchase_orders)


def late_delivery_classifier(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.late_delivery_classifier(_t(spark, root).purchase_orders)


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return forecasting.weekly_demand_forecast(t.sales_orders, t.products)


def stockout_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.stockout_risk_classifier(_t(spark, root).sales_orders)


def sku_demand_segments(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.sku_demand_segments(_t(spark, root).sales_orders)


def reorder_policy_tuning(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return forecasting.reorder_policy_tuning(t.sales_orders, t.purchase_orders)


def stockout_rate_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revisions.stockout_rate_revisions(_t(spark, root).sales_orders)


def risk_priority_list(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return risk.risk_priority_list(t.products, t.sales_orders, t.purchase_orders)


def stockout_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return drivers.stockout_drivers(t.products, t.sales_orders, t.purchase_orders)
