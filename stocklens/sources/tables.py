"""The six tables: names, declared types, and reading them typed.

Raw feeds deliver money and rates as unrounded doubles. The declared model
stores them as decimals at a fixed scale (price and costs in cents, revenue
in cents, defect rate in thousandths of a percent), so every analysis reads
the tables through :func:`apply_declared_types`, which rounds half away from
zero and nulls a value that does not fit. Ids are bigint, counts int, dates
date and load times timestamp. Text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parents before children: the order in which tables are created and replaced.
TABLE_NAMES = (
    "categories",
    "suppliers",
    "warehouses",
    "products",
    "purchase_orders",
    "sales_orders",
)

# Declared column types of each table, in column order.
DECLARED_TYPES: dict[str, list[tuple[str, str]]] = {
    "categories": [("category_id", "bigint"), ("category_name", "string")],
    "suppliers": [
        ("supplier_id", "bigint"),
        ("supplier_name", "string"),
        ("hq_location", "string"),
    ],
    "warehouses": [
        ("warehouse_id", "bigint"),
        ("warehouse_name", "string"),
        ("city", "string"),
    ],
    "products": [
        ("sku", "string"),
        ("category_id", "bigint"),
        ("price", "decimal(10,2)"),
        ("availability", "int"),
        ("annual_units_sold", "int"),
        ("revenue_generated", "decimal(12,2)"),
        ("customer_demographics", "string"),
        ("starting_stock", "int"),
        ("order_lead_time", "int"),
        ("std_order_qty", "int"),
        ("shipping_times", "int"),
        ("shipping_carriers", "string"),
        ("shipping_costs", "decimal(10,2)"),
        ("supplier_id", "bigint"),
        ("warehouse_id", "bigint"),
        ("promised_lead_time", "int"),
        ("production_volumes", "int"),
        ("manufacturing_lead_time", "int"),
        ("manufacturing_costs", "decimal(10,2)"),
        ("inspection_results", "string"),
        ("defect_rate_pct", "decimal(6,3)"),
        ("transportation_modes", "string"),
        ("routes", "string"),
        ("costs", "decimal(10,2)"),
    ],
    "purchase_orders": [
        ("po_id", "bigint"),
        ("sku", "string"),
        ("supplier_id", "bigint"),
        ("order_date", "date"),
        ("promised_lead_time_days", "int"),
        ("actual_lead_time_days", "int"),
        ("received_date", "date"),
        ("qty_ordered", "int"),
        ("loaded_at", "timestamp"),
    ],
    "sales_orders": [
        ("so_id", "bigint"),
        ("sku", "string"),
        ("week_start_date", "date"),
        ("qty_demanded", "int"),
        ("qty_fulfilled", "int"),
        ("stockout_flag", "int"),
        ("ending_stock", "int"),
        ("loaded_at", "timestamp"),
    ],
    # Delivered by accounting and read on its own, not loaded with the six.
    "supplier_invoices": [
        ("invoice_id", "bigint"),
        ("po_id", "bigint"),
        ("supplier_id", "bigint"),
        ("invoice_date", "date"),
        ("qty_invoiced", "int"),
        ("unit_cost", "decimal(12,2)"),
    ],
}


def ddl(table: str) -> str:
    """The declared schema of ``table`` as a Spark DDL string."""
    return ", ".join(f"{name} {typ}" for name, typ in DECLARED_TYPES[table])


def typed_column(name: str, typ: str, source: Column | None = None) -> Column:
    """``source`` (default: the column ``name``) in its declared type.

    A value that does not fit becomes null instead of failing the job.
    """
    src = F.col(name) if source is None else source
    return src.try_cast(typ).alias(name)


def apply_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, typed."""
    return df.select(*[typed_column(n, t) for n, t in DECLARED_TYPES[table]])


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The raw Parquet table ``root/table.parquet`` as delivered."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def read_typed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table under ``root`` with its declared types applied."""
    return apply_declared_types(read_raw(spark, root, table), table)


class Tables:
    """Lazy access to the typed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, typed: bool = True):
        self.spark = spark
        self.root = root
        self.typed = typed

    def __getattr__(self, table: str) -> DataFrame:
        if table not in DECLARED_TYPES:
            raise AttributeError(table)
        if self.typed:
            return read_typed(self.spark, self.root, table)
        return read_raw(self.spark, self.root, table)

    def all(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in TABLE_NAMES}
