"""Supplier performance: lead times, lateness, trends and percentiles.

Purchase orders are aggregated per supplier id (or per SKU and supplier id)
before they meet the supplier table; names merge afterwards by adding the
partial moments, so only small partial aggregates are shuffled even when one
supplier serves a large share of all orders.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.sqltext import ratio as _r, stddev as _sd, typed_cte as _cte
from stocklens.functions.numeric import round_double, round_ratio, sample_stddev
from stocklens.functions.ordering import SortKey, positions_within, previous_value
from stocklens.functions.versions import current_versions

RATE = "decimal(10,1)"


def _late() -> F.Column:
    return F.col("actual_lead_time_days") > F.col("promised_lead_time_days")


def lead_time_moments(purchase_orders: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: orders, late orders, and count/sum/sum of squares of
    promised and actual lead times."""
    act = F.col("actual_lead_time_days").cast("bigint")
    prom = F.col("promised_lead_time_days").cast("bigint")
    return purchase_orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_late()).alias("late"),
        F.count(prom).alias("p_n"),
        F.sum(prom).alias("p_sum"),
        F.count(act).alias("a_n"),
        F.sum(act).alias("a_sum"),
        F.sum(act * act).alias("a_sq"),
    )


_MOMENTS = ["orders", "late", "p_n", "p_sum", "a_n", "a_sum", "a_sq"]


def _merge(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _MOMENTS])


def supplier_reliability(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name: orders, mean promised and actual lead time, the
    spread of actual lead times, and the share of orders later than
    promised (orders without a lead time stay in the denominator)."""
    per_id = lead_time_moments(purchase_orders, "supplier_id")
    named = per_id.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    g = _merge(named, "supplier_name")
    return g.select(
        "supplier_name",
        F.col("orders").alias("total_pos"),
        round_ratio(F.col("p_sum"), F.col("p_n"), 1, RATE).alias("avg_promised_days"),
        round_ratio(F.col("a_sum"), F.col("a_n"), 1, RATE).alias("avg_actual_days"),
        round_double(sample_stddev(F.col("a_n"), F.col("a_sum"), F.col("a_sq")), 1, RATE).alias(
            "lead_time_stddev"
        ),
        round_ratio(F.col("late") * F.lit(100), F.col("orders"), 1, RATE).alias("late_delivery_rate_pct"),
    )


def supplier_reliability_current(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier reliability on current order versions, so corrected and
    repeated orders count once."""
    return supplier_reliability(current_versions(purchase_orders, "po_id"), suppliers)


def slowest_products(purchase_orders: DataFrame, suppliers: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` SKU and supplier-name pairs with the longest mean actual
    lead time, with their rank among all pairs (ties share a rank).

    Every pair slower than a top-``k`` pair is itself in the top ``k``, so
    ranking after the limit gives the same ranks as ranking all pairs.
    """
    per = lead_time_moments(purchase_orders, "sku", "supplier_id").select(
        "sku", "supplier_id", "a_n", "a_sum"
    )
    named = per.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    g = named.groupBy("sku", "supplier_name").agg(F.sum("a_n").alias("a_n"), F.sum("a_sum").alias("a_sum"))
    m = g.withColumn("_m", F.try_divide(F.col("a_sum").cast("double"), F.col("a_n").cast("double")))
    top = m.orderBy(
        F.col("_m").desc_nulls_first(), F.col("sku").asc_nulls_last(), F.col("supplier_name").asc_nulls_last()
    ).limit(k)
    w = Window.orderBy(F.col("_m").desc_nulls_first())
    return top.select(
        "sku",
        "supplier_name",
        round_ratio(F.col("a_sum"), F.col("a_n"), 1, RATE).alias("avg_actual_lead_time"),
        F.rank().over(w).cast("int").alias("slowness_rank"),
    )


TREND_CHUNK = SortKey("order_date", ascending=True, nulls_first=False)
TREND_ORDER = [SortKey("po_id"), SortKey("loaded_at")]


def lead_time_changes(purchase_orders: DataFrame, part: list[str]) -> DataFrame:
    """Per ``part`` group: the count and sum of (actual - previous actual)
    over rows whose previous row has a lead time. Rows are ordered by order
    date, order number and load time across all SKUs. Groups without such a
    row are absent."""
    prev = previous_value(
        purchase_orders.select(*part, "order_date", "po_id", "loaded_at", "actual_lead_time_days"),
        part, TREND_CHUNK, TREND_ORDER, "actual_lead_time_days",
    ).where(F.col("_previous").isNotNull())
    delta = F.col("actual_lead_time_days").cast("bigint") - F.col("_previous").cast("bigint")
    return prev.groupBy(*part).agg(F.count(delta).alias("d_n"), F.sum(delta).alias("d_sum"))


def supplier_lead_time_trend(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name, the mean change in actual lead time from each
    order to the one before it. Without nulls this is (last - first) /
    (orders - 1); it is not a regression slope."""
    named = purchase_orders.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    ch = lead_time_changes(named, ["supplier_name"])
    return ch.select(
        "supplier_name",
        round_ratio(F.col("d_sum"), F.col("d_n"), 2, "decimal(12,2)").alias("avg_change_vs_prior_po"),
    )


def supplier_scorecard(suppliers: DataFrame, products: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """One row per supplier id: products supplied, orders, mean and spread
    of actual lead time, late rate and lead-time trend."""
    prods = products.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products_supplied")
    )
    mom = lead_time_moments(purchase_orders, "supplier_id")
    trend = lead_time_changes(purchase_orders.where(F.col("supplier_id").isNotNull()), ["supplier_id"])
    j = (
        suppliers.select("supplier_id", "supplier_name")
        .join(prods, "supplier_id", "left")
        .join(mom, "supplier_id", "left")
        .join(trend, "supplier_id", "left")
    )
    orders = F.coalesce(F.col("orders"), F.lit(0))
    return j.select(
        "supplier_id",
        "supplier_name",
        F.coalesce(F.col("products_supplied"), F.lit(0)).alias("products_supplied"),
        orders.alias("total_pos"),
        round_ratio(F.col("a_sum"), F.col("a_n"), 1, RATE).alias("avg_actual_days"),
        round_double(sample_stddev(F.col("a_n"), F.col("a_sum"), F.col("a_sq")), 1, RATE).alias(
            "lead_time_stddev"
        ),
        round_ratio(F.col("late") * F.lit(100), F.col("orders"), 1, RATE).alias("late_delivery_rate_pct"),
        round_ratio(F.col("d_sum"), F.col("d_n"), 2, "decimal(12,2)").alias("avg_change_vs_prior_po"),
    )


def supplier_monthly_late_rate(purchase_orders: DataFrame) -> DataFrame:
    """Late-delivery rate of each supplier id per month of order date."""
    g = purchase_orders.groupBy("supplier_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_pos"), F.count_if(_late()).alias("late_pos")
    )
    return g.select(
        "supplier_id", "month", "total_pos", "late_pos",
        round_ratio(F.col("late_pos") * F.lit(100), F.col("total_pos"), 1, RATE).alias("late_rate_pct"),
    )


QUANTILES = (("p50_days", 50), ("p90_days", 90), ("p99_days", 99))


def lead_time_percentiles(purchase_orders: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of actual lead
    time per supplier id.

    Lead times are whole days, so each supplier's values reduce to a small
    histogram (one row per distinct value) before any ordering; the
    percentile is the smallest value whose cumulative count reaches q * n.
    """
    hist = purchase_orders.where(F.col("actual_lead_time_days").isNotNull()).groupBy(
        "supplier_id", "actual_lead_time_days"
    ).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("supplier_id").orderBy("actual_lead_time_days")
    cum = hist.select(
        "supplier_id",
        "actual_lead_time_days",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy("supplier_id")).alias("_n"),
    )
    aggs = [F.max("_n").alias("orders")]
    for name, q in QUANTILES:
        reached = F.col("_cum") * F.lit(100) >= F.col("_n") * F.lit(q)
        aggs.append(F.min(F.when(reached, F.col("actual_lead_time_days"))).cast("int").alias(name))
    return cum.groupBy("supplier_id").agg(*aggs)


def approx_lead_time_quantiles(purchase_orders: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of actual lead time per
    supplier id: the observed value whose rank (number of values up to it) is
    nearest to the wanted one, the smaller of two as near. Lead times are
    whole days, so a count per supplier and day is all that is gathered."""
    days = purchase_orders.where("actual_lead_time_days IS NOT NULL").groupBy("supplier_id", "actual_lead_time_days").agg(
        F.count(F.lit(1)).alias("_c")
    )
    of_supplier = Window.partitionBy("supplier_id")
    ranked = days.withColumn("_n", F.sum("_c").over(of_supplier)).withColumn(
        "_r", F.sum("_c").over(of_supplier.orderBy("actual_lead_time_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return ranked.groupBy("supplier_id").agg(
        F.max("_n").alias("orders"),
        *[
            F.min(F.struct(F.abs(F.col("_r") * 100 - F.col("_n") * q), F.col("actual_lead_time_days").alias("v")))["v"].cast("int").alias(name)
            for name, q in QUANTILES
        ],
    )


def single_source_skus(purchase_orders: DataFrame) -> DataFrame:
    """SKUs whose current orders all went to one supplier id."""
    cur = current_versions(purchase_orders, "po_id").where(
        F.col("sku").isNotNull() & F.col("supplier_id").isNotNull()
    )
    g = cur.groupBy("sku").agg(
        F.min("supplier_id").alias("supplier_id"),
        F.max("supplier_id").alias("_max"),
        F.count(F.lit(1)).alias("orders"),
    )
    return g.where(F.col("supplier_id") == F.col("_max")).select("sku", "supplier_id", "orders")


AS_OF = dt.date(2024, 12, 31)


def open_purchase_orders(purchase_orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Current orders placed by ``as_of`` and not received by then, with
    days outstanding and days past the promised lead time."""
    cur = current_versions(purchase_orders, "po_id")
    d = F.lit(as_of)
    open_ = cur.where(
        (F.col("order_date") <= d) & (F.col("received_date").isNull() | (F.col("received_date") > d))
    )
    out_days = F.datediff(d, F.col("order_date"))
    return open_.select(
        "po_id", "sku", "supplier_id", "order_date",
        out_days.cast("int").alias("days_outstanding"),
        (out_days - F.col("promised_lead_time_days")).cast("int").alias("days_past_promise"),
    )


def weekly_inbound_by_warehouse(purchase_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and units received per warehouse and receipt week (the Monday
    on or before the receipt date), from current order versions."""
    cur = current_versions(purchase_orders, "po_id").where(F.col("received_date").isNotNull())
    per = cur.groupBy("sku", F.trunc("received_date", "week").alias("receipt_week")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("qty_ordered").cast("bigint")).alias("units"),
    )
    j = per.join(products.where(F.col("warehouse_id").isNotNull()).select("sku", "warehouse_id"), "sku")
    g = j.groupBy("warehouse_id", "receipt_week").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units")
    )
    return g.select(
        "warehouse_id", "receipt_week", F.col("orders").cast("bigint"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )



def supplier_promise_drift(purchase_orders: DataFrame) -> DataFrame:
    """Per supplier id and calendar quarter of order date: orders with both
    lead times, the mean gap (actual - promised, days, 2 places), the same
    figure for the quarter before (null if it had no such orders) and the
    drift between the two. Current order versions only."""
    cur = current_versions(purchase_orders, "po_id").where(
        F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull()
        & F.col("actual_lead_time_days").isNotNull() & F.col("promised_lead_time_days").isNotNull()
    )
    gap = F.col("actual_lead_time_days").cast("bigint") - F.col("promised_lead_time_days").cast("bigint")
    g = cur.groupBy("supplier_id", F.trunc("order_date", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(gap).alias("_s")
    ).select("supplier_id", "quarter", "orders",
             round_ratio(F.col("_s"), F.col("orders"), 2, "decimal(12,2)").alias("avg_gap_days"))
    # The quarter before joins as the next quarter's predecessor; one row per
    # supplier and quarter on each side, so no window over a supplier.
    prev = g.select("supplier_id", F.add_months("quarter", 3).alias("quarter"),
                    F.col("avg_gap_days").alias("prev_avg_gap_days"))
    j = g.join(prev, ["supplier_id", "quarter"], "left")
    return j.select(
        "supplier_id", "quarter", "orders", "avg_gap_days", "prev_avg_gap_days",
        (F.col("avg_gap_days") - F.col("prev_avg_gap_days")).cast("decimal(13,2)").alias("drift_days"),
    )


SWITCH_CHUNK = SortKey("order_date")
SWITCH_ORDER = [SortKey("po_id")]


def sku_supplier_switches(purchase_orders: DataFrame) -> DataFrame:
    """Each change of supplier between consecutive orders of a SKU (current
    versions with SKU, supplier and order date, ordered by order date and
    order number), with the run of orders under the supplier before the
    change and the run after it: orders and mean actual lead time of each
    run (days, 2 places), and the change between the two means.

    Orders are compared with their predecessor and numbered into runs in
    pieces of one order date, so a SKU holding a large share of all orders
    is still spread over many tasks.
    """
    cur = current_versions(purchase_orders, "po_id").where(
        F.col("sku").isNotNull() & F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("sku", "po_id", "supplier_id", "order_date", "actual_lead_time_days")
    prev = previous_value(cur, ["sku"], SWITCH_CHUNK, SWITCH_ORDER, "supplier_id", "_prev_supplier")
    switch = F.col("_prev_supplier").isNotNull() & (F.col("_prev_supplier") != F.col("supplier_id"))
    runs = positions_within(prev, ["sku"], SWITCH_CHUNK, SWITCH_ORDER, {"_run": switch.cast("int")})
    act = F.col("actual_lead_time_days").cast("bigint")
    per_run = runs.groupBy("sku", "_run").agg(
        F.first("supplier_id").alias("supplier_id"),
        F.min_by(F.struct("order_date", "po_id"), F.struct("order_date", "po_id")).alias("_first"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(act).alias("_s"),
        F.count(act).alias("_n"),
    ).select(
        "sku", "_run", "supplier_id", F.col("_first.order_date").alias("switch_date"),
        F.col("_first.po_id").alias("po_id"), "orders",
        round_ratio(F.col("_s"), F.col("_n"), 2, "decimal(12,2)").alias("avg_lead_time"),
    )
    before = per_run.select(
        "sku", (F.col("_run") + 1).alias("_run"), F.col("supplier_id").alias("from_supplier_id"),
        F.col("orders").alias("orders_before"), F.col("avg_lead_time").alias("avg_lead_time_before"),
    )
    after = per_run.where(F.col("_run") > 0)
    j = after.join(before, ["sku", "_run"])
    return j.select(
        "sku", "switch_date", "po_id", "from_supplier_id",
        F.col("supplier_id").alias("to_supplier_id"),
        "orders_before", "avg_lead_time_before",
        F.col("orders").alias("orders_after"), F.col("avg_lead_time").alias("avg_lead_time_after"),
        (F.col("avg_lead_time") - F.col("avg_lead_time_before")).cast("decimal(13,2)").alias("lead_time_change"),
    )

# DuckDB statements over the raw tables stating what each job returns.
SUPPLIER_RELIABILITY_SQL = f"""{_cte("purchase_orders", "suppliers")}
SELECT su.supplier_name, count(*) AS total_pos,
  {_r("sum(po.promised_lead_time_days)", "count(po.promised_lead_time_days)", 1, "DECIMAL(10,1)")} AS avg_promised_days,
  {_r("sum(po.actual_lead_time_days)", "count(po.actual_lead_time_days)", 1, "DECIMAL(10,1)")} AS avg_actual_days,
  CAST(round({_sd("count(po.actual_lead_time_days)", "sum(po.actual_lead_time_days)", "sum(po.actual_lead_time_days::BIGINT * po.actual_lead_time_days)")}, 1) AS DECIMAL(10,1)) AS lead_time_stddev,
  {_r("count(*) FILTER (WHERE po.actual_lead_time_days > po.promised_lead_time_days) * 100", "count(*)", 1, "DECIMAL(10,1)")} AS late_delivery_rate_pct
FROM po JOIN su ON po.supplier_id = su.supplier_id
GROUP BY su.supplier_name"""

SLOWEST_PRODUCTS_SQL = f"""{_cte("purchase_orders", "suppliers")},
g AS (SELECT po.sku, su.supplier_name, sum(po.actual_lead_time_days) AS s, count(po.actual_lead_time_days) AS n,
        avg(po.actual_lead_time_days) AS m
      FROM po JOIN su ON po.supplier_id = su.supplier_id GROUP BY 1, 2)
SELECT sku, supplier_name, {_r("s", "n", 1, "DECIMAL(10,1)")} AS avg_actual_lead_time,
  CAST(rank() OVER (ORDER BY m DESC NULLS FIRST) AS INTEGER) AS slowness_rank
FROM g ORDER BY m DESC NULLS FIRST, sku NULLS LAST, supplier_name NULLS LAST LIMIT 15"""

SUPPLIER_LEAD_TIME_TREND_SQL = f"""{_cte("purchase_orders", "suppliers")},
d AS (SELECT su.supplier_name, po.actual_lead_time_days AS a,
        lag(po.actual_lead_time_days) OVER (PARTITION BY su.supplier_name
          ORDER BY po.order_date NULLS LAST, po.po_id, po.loaded_at) AS prev
      FROM po JOIN su ON po.supplier_id = su.supplier_id)
SELECT supplier_name, {_r("sum(a - prev)", "count(a - prev)", 2, "DECIMAL(12,2)")} AS avg_change_vs_prior_po
FROM d WHERE prev IS NOT NULL GROUP BY supplier_name"""

SUPPLIER_MONTHLY_LATE_RATE_SQL = f"""{_cte("purchase_orders")}
SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, count(*) AS total_pos,
  count(*) FILTER (WHERE actual_lead_time_days > promised_lead_time_days) AS late_pos,
  {_r("count(*) FILTER (WHERE actual_lead_time_days > promised_lead_time_days) * 100", "count(*)", 1, "DECIMAL(10,1)")} AS late_rate_pct
FROM po GROUP BY 1, 2"""

LEAD_TIME_PERCENTILES_SQL = f"""{_cte("purchase_orders")}
SELECT supplier_id, count(*) AS orders,
  CAST(quantile_disc(actual_lead_time_days, 0.5) AS INTEGER) AS p50_days,
  CAST(quantile_disc(actual_lead_time_days, 0.9) AS INTEGER) AS p90_days,
  CAST(quantile_disc(actual_lead_time_days, 0.99) AS INTEGER) AS p99_days
FROM po WHERE actual_lead_time_days IS NOT NULL GROUP BY supplier_id"""

_CURRENT_PO = """cur AS (SELECT * FROM po QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY loaded_at DESC) = 1)"""

SINGLE_SOURCE_SKUS_SQL = f"""{_cte("purchase_orders")}, {_CURRENT_PO}
SELECT sku, min(supplier_id) AS supplier_id, count(*) AS orders FROM cur
WHERE sku IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY sku HAVING count(DISTINCT supplier_id) = 1"""

OPEN_PURCHASE_ORDERS_SQL = f"""{_cte("purchase_orders")}, {_CURRENT_PO}
SELECT po_id, sku, supplier_id, order_date, CAST(DATE '2024-12-31' - order_date AS INTEGER) AS days_outstanding,
  CAST(DATE '2024-12-31' - order_date - promised_lead_time_days AS INTEGER) AS days_past_promise
FROM cur WHERE order_date <= DATE '2024-12-31' AND (received_date IS NULL OR received_date > DATE '2024-12-31')"""

WEEKLY_INBOUND_BY_WAREHOUSE_SQL = f"""{_cte("purchase_orders", "products")}, {_CURRENT_PO}
SELECT p.warehouse_id, date_trunc('week', cur.received_date)::DATE AS receipt_week, count(*) AS orders,
  coalesce(sum(cur.qty_ordered), 0)::BIGINT AS units
FROM cur JOIN p ON cur.sku = p.sku
WHERE cur.received_date IS NOT NULL AND p.warehouse_id IS NOT NULL GROUP BY 1, 2"""

SUPPLIER_RELIABILITY_CURRENT_SQL = SUPPLIER_RELIABILITY_SQL.replace(
    "FROM po JOIN su", "FROM (SELECT * FROM po QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY loaded_at DESC) = 1) po JOIN su"
)


# A weight below this vanishes in double precision.
LEAST_WEIGHT = 1e-18
# Weights are scaled up within a block of orders; the scale stays under this.
LARGEST_SCALE = 1e200


def smoothing_block(alpha: float) -> tuple[int, int]:
    """Orders after which a weight vanishes, and orders in a block."""
    per_order = -math.log(1.0 - alpha)
    lags = math.ceil(-math.log(LEAST_WEIGHT) / per_order)
    return lags, max(lags, int(math.log(LARGEST_SCALE) / per_order))


def supplier_lead_time_ewma(purchase_orders: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed actual lead time per supplier id after each
    order, in order-date then order-number order, on current versions:
    s1 = a1 and sk = alpha * ak + (1 - alpha) * s(k-1).

    Unrolled, sk = alpha * sum of (1-alpha)**(k-i) * ai over earlier orders
    plus (1-alpha)**k * a1. Orders are numbered per supplier without gathering
    a supplier in one task and cut into blocks. Each block also receives the
    orders before it whose weight does not vanish in double precision, so a
    running sum within (supplier, block) computes every value.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1.0 - alpha
    halo, size = smoothing_block(alpha)
    cur = current_versions(purchase_orders, "po_id").where(
        F.col("supplier_id").isNotNull() & F.col("actual_lead_time_days").isNotNull()
    ).select("supplier_id", "po_id", "order_date", "actual_lead_time_days")
    from stocklens.functions.ordering import positions_within

    pos = positions_within(cur, ["supplier_id"], SortKey("order_date"), [SortKey("po_id")])
    block = F.call_function("div", F.col("_pos") - 1, F.lit(size))
    own = pos.withColumn("_block", block).withColumn("_halo", F.lit(False))
    tail = own.where((F.col("_pos") - 1) % size >= size - halo).withColumn(
        "_block", F.col("_block") + 1
    ).withColumn("_halo", F.lit(True))
    rows = own.unionByName(tail)
    rel = (F.col("_pos") - F.col("_block") * size).cast("double")
    w = (
        Window.partitionBy("supplier_id", "_block").orderBy("_pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weighted = F.sum(F.col("actual_lead_time_days") * F.pow(F.lit(decay), -rel)).over(w)
    first = pos.where(F.col("_pos") == 1).select("supplier_id", F.col("actual_lead_time_days").alias("_first"))
    out = rows.withColumn("_acc", weighted * F.pow(F.lit(decay), rel) * F.lit(alpha)).where(~F.col("_halo"))
    out = out.join(first, "supplier_id").withColumn(
        "smoothed_days",
        F.col("_acc") + F.pow(F.lit(decay), F.col("_pos")) * F.col("_first"),
    )
    return out.select("supplier_id", "po_id", "order_date", "actual_lead_time_days", "smoothed_days")

SUPPLIER_PROMISE_DRIFT_SQL = f"""{_cte("purchase_orders")}, {_CURRENT_PO},
g AS (SELECT supplier_id, date_trunc('quarter', order_date)::DATE AS quarter, count(*) AS orders,
        {_r("sum(actual_lead_time_days::BIGINT - promised_lead_time_days)", "count(*)", 2, "DECIMAL(12,2)")} AS avg_gap_days
      FROM cur WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL
        AND actual_lead_time_days IS NOT NULL AND promised_lead_time_days IS NOT NULL GROUP BY 1, 2)
SELECT a.supplier_id, a.quarter, a.orders, a.avg_gap_days, b.avg_gap_days AS prev_avg_gap_days,
  CAST(a.avg_gap_days - b.avg_gap_days AS DECIMAL(13,2)) AS drift_days
FROM g a LEFT JOIN g b ON a.supplier_id = b.supplier_id AND b.quarter = (a.quarter - INTERVAL 3 MONTH)::DATE"""

SKU_SUPPLIER_SWITCHES_SQL = f"""{_cte("purchase_orders")}, {_CURRENT_PO},
o AS (SELECT sku, po_id, supplier_id, order_date, actual_lead_time_days,
        lag(supplier_id) OVER (PARTITION BY sku ORDER BY order_date, po_id NULLS LAST) AS prev_supplier
      FROM cur WHERE sku IS NOT NULL AND supplier_id IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN prev_supplier <> supplier_id THEN 1 ELSE 0 END)
        OVER (PARTITION BY sku ORDER BY order_date, po_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS run FROM o),
g AS (SELECT sku, run, any_value(supplier_id) AS supplier_id, min(order_date) AS switch_date,
        arg_min(po_id, (order_date, po_id)) AS po_id, count(*) AS orders,
        {_r("sum(actual_lead_time_days)", "count(actual_lead_time_days)", 2, "DECIMAL(12,2)")} AS avg_lead_time
      FROM r GROUP BY sku, run)
SELECT a.sku, a.switch_date, a.po_id, b.supplier_id AS from_supplier_id, a.supplier_id AS to_supplier_id,
  b.orders AS orders_before, b.avg_lead_time AS avg_lead_time_before,
  a.orders AS orders_after, a.avg_lead_time AS avg_lead_time_after,
  CAST(a.avg_lead_time - b.avg_lead_time AS DECIMAL(13,2)) AS lead_time_change
FROM g a JOIN g b ON a.sku = b.sku AND b.run = a.run - 1 WHERE a.run > 0"""
