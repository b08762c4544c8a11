"""Data checks: row counts, orphans, impossible values, repeats, versions,
and the declared key, reference, required-value and length rules.

Every check returns a DataFrame; an empty result means the data passed.
Orphans use anti joins, which Spark runs as a broadcast or a shuffled hash
join depending on the parent's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.sources.tables import TABLE_NAMES

# Declared primary key of each table.
PRIMARY_KEYS = {
    "categories": "category_id",
    "suppliers": "supplier_id",
    "warehouses": "warehouse_id",
    "products": "sku",
    "purchase_orders": "po_id",
    "sales_orders": "so_id",
}

# Declared references: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("products", "warehouse_id", "warehouses", "warehouse_id"),
    ("purchase_orders", "sku", "products", "sku"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("sales_orders", "sku", "products", "sku"),
]

# Columns that may not be null, besides the primary keys.
REQUIRED = [("categories", "category_name"), ("suppliers", "supplier_name")]

# Declared maximum lengths, in characters.
MAX_LENGTHS = [
    ("products", "sku", 10),
    ("categories", "category_name", 50),
    ("suppliers", "supplier_name", 50),
    ("suppliers", "hq_location", 50),
    ("warehouses", "warehouse_name", 80),
    ("warehouses", "city", 50),
    ("products", "customer_demographics", 50),
    ("products", "shipping_carriers", 50),
    ("products", "inspection_results", 20),
    ("products", "transportation_modes", 20),
    ("products", "routes", 20),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each of the six tables as delivered, empty ones too."""
    return _union([
        tables[t].agg(F.count(F.lit(1)).alias("count")).select(F.lit(t).alias("table_name"), "count")
        for t in TABLE_NAMES
    ])


def orphans(child: DataFrame, parent: DataFrame, column: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``column`` is null or matches no parent key."""
    pk = parent_key or column
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.join(keys, child[column] == keys["_pk"], "left_anti")


def orphan_po_skus(purchase_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase order rows whose SKU matches no product exactly."""
    return orphans(purchase_orders, products, "sku").select("po_id")


def orphan_product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category id is null or matches no category."""
    return orphans(products, categories, "category_id").select("sku")


def orphan_product_suppliers(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products whose supplier id is null or matches no supplier."""
    return orphans(products, suppliers, "supplier_id").select("sku")


def orphan_product_warehouses(products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Products whose warehouse id is null or matches no warehouse."""
    return orphans(products, warehouses, "warehouse_id").select("sku")


def orphan_sales_skus(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows whose SKU matches no product exactly."""
    return orphans(sales, products, "sku").select("so_id", "sku")


def impossible_receipt_dates(purchase_orders: DataFrame) -> DataFrame:
    """Purchase order rows received strictly before they were ordered."""
    return purchase_orders.where(F.col("received_date") < F.col("order_date"))


def negative_stock(sales: DataFrame) -> DataFrame:
    """Sales rows whose recorded ending stock is below zero."""
    return sales.where(F.col("ending_stock") < 0)


def _copies(df: DataFrame, table: str, key: str) -> DataFrame:
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return g.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "loaded_at", "copies")


def duplicate_fact_rows(purchase_orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Fact rows delivered more than once, identical in every column."""
    return _copies(purchase_orders, "purchase_orders", "po_id").unionByName(
        _copies(sales, "sales_orders", "so_id")
    )


def _versions(df: DataFrame, table: str, key: str) -> DataFrame:
    g = df.groupBy(key).agg(
        F.count_distinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("versions") >= 2)
    return g.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"),
                    "versions", "first_loaded_at", "last_loaded_at")


def restated_records(purchase_orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Fact records delivered in more than one version."""
    return _versions(purchase_orders, "purchase_orders", "po_id").unionByName(
        _versions(sales, "sales_orders", "so_id")
    )


def _too_long(column: str, limit: int) -> Column:
    return F.length(F.col(column)) > limit


def rule_flags(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """``table`` with one boolean column per declared rule it can break:
    ``_pk``, ``_fk_<column>``, ``_nn_<column>`` and ``_len_<column>``."""
    df = tables[table]
    key = PRIMARY_KEYS[table]
    # Only keys that come more than once are joined back: few in sound data.
    repeated = _key_counts(df, key).where("_rows > 1").select(F.col(key).alias("_k"))
    out = df.join(repeated, df[key] == repeated["_k"], "left")
    out = out.withColumn("_pk", F.col(key).isNull() | F.col("_k").isNotNull()).drop("_k")
    for child, column, parent, pk in FOREIGN_KEYS:
        if child != table:
            continue
        keys = tables[parent].select(F.col(pk).alias(f"_p_{column}")).where(
            F.col(f"_p_{column}").isNotNull()
        ).distinct()
        out = out.join(keys, out[column] == keys[f"_p_{column}"], "left")
        out = out.withColumn(
            f"_fk_{column}", F.col(column).isNotNull() & F.col(f"_p_{column}").isNull()
        ).drop(f"_p_{column}")
    for t, column in REQUIRED:
        if t == table:
            out = out.withColumn(f"_nn_{column}", F.col(column).isNull())
    for t, column, limit in MAX_LENGTHS:
        if t == table:
            out = out.withColumn(f"_len_{column}", F.coalesce(_too_long(column, limit), F.lit(False)))
    return out


def _rule_columns(table: str) -> list[tuple[str, str, str]]:
    """(flag column, checked column, rule) for every rule of ``table``."""
    cols = [("_pk", PRIMARY_KEYS[table], "primary_key")]
    cols += [(f"_fk_{c}", c, "foreign_key") for t, c, _, _ in FOREIGN_KEYS if t == table]
    cols += [(f"_nn_{c}", c, "not_null") for t, c in REQUIRED if t == table]
    cols += [(f"_len_{c}", c, "max_length") for t, c, _ in MAX_LENGTHS if t == table]
    return cols


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared rule, one row per table, column and rule
    with at least one violation. No rows means clean.

    Rows are counted per value before anything is compared, so a table never
    meets itself, and a reference is looked up once for each different value.
    """
    frames = []
    for table in TABLE_NAMES:
        df, key = tables[table], PRIMARY_KEYS[table]
        broken = _key_counts(df, key).where(F.col(key).isNull() | (F.col("_rows") > 1))
        frames.append(_violations(table, key, "primary_key", broken.agg(F.sum("_rows").alias("violations"))))
        for _, column, parent, parent_key in (f for f in FOREIGN_KEYS if f[0] == table):
            values = _key_counts(df, column).where(F.col(column).isNotNull())
            missing = values.join(tables[parent].select(F.col(parent_key).alias(column)), column, "left_anti")
            frames.append(_violations(table, column, "foreign_key", missing.agg(F.sum("_rows").alias("violations"))))
        checks = [(c, "not_null", F.col(c).isNull()) for t, c in REQUIRED if t == table]
        checks += [(c, "max_length", _too_long(c, limit)) for t, c, limit in MAX_LENGTHS if t == table]
        if checks:
            counted = df.agg(*[F.count_if(check).alias(f"_{i}") for i, (_, _, check) in enumerate(checks)])
            found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violations")) for i, (c, rule, _) in enumerate(checks)])
            frames.append(counted.select(F.lit(table).alias("table_name"), F.explode(found).alias("_r")).select("table_name", "_r.*"))
    return _union(frames).where(F.col("violations") > 0)


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))


def _violations(table: str, column: str, rule: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "violations")


def split_invalid_rows(tables: dict[str, DataFrame], table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with the array ``broken_rules``) of
    ``table``. Parents are checked against their full delivered table."""
    rules = _rule_columns(table)
    flagged = rule_flags(tables, table)
    broken = F.filter(
        F.array(*[F.when(F.col(f), F.lit(rule)) for f, _, rule in rules]), lambda x: x.isNotNull()
    )
    tagged = flagged.withColumn("broken_rules", F.array_distinct(broken)).drop(*[f for f, _, _ in rules])
    cols = tables[table].columns
    valid = tagged.where(F.size("broken_rules") == 0).select(*cols)
    quarantined = tagged.where(F.size("broken_rules") > 0).select(*cols, "broken_rules")
    return valid, quarantined


def quarantine_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rows quarantined per table and rule; a row breaking two rules counts
    under both."""
    frames = [
        q.select(F.explode("broken_rules").alias("rule")).groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows_quarantined"))
        .select(F.lit(t).alias("table_name"), "rule", "rows_quarantined")
        for t, q in quarantined.items()
    ]
    return _union(frames)


# DuckDB statements over the raw tables stating what each check returns.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS count FROM {t}" for t in TABLE_NAMES
)

ORPHAN_PO_SKUS_SQL = """SELECT po.po_id FROM purchase_orders po
WHERE po.sku IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = po.sku)"""

ORPHAN_PRODUCT_CATEGORIES_SQL = """SELECT p.sku FROM products p
WHERE p.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)"""

ORPHAN_PRODUCT_SUPPLIERS_SQL = """SELECT p.sku FROM products p
WHERE p.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = p.supplier_id)"""

ORPHAN_PRODUCT_WAREHOUSES_SQL = """SELECT p.sku FROM products p
WHERE p.warehouse_id IS NULL OR NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = p.warehouse_id)"""

ORPHAN_SALES_SKUS_SQL = """SELECT s.so_id, s.sku FROM sales_orders s
WHERE s.sku IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = s.sku)"""

IMPOSSIBLE_RECEIPT_DATES_SQL = "SELECT * FROM purchase_orders WHERE received_date < order_date"

NEGATIVE_STOCK_SQL = "SELECT * FROM sales_orders WHERE ending_stock < 0"

DUPLICATE_FACT_ROWS_SQL = """SELECT 'purchase_orders' AS table_name, po_id AS record_id, loaded_at, count(*) AS copies
FROM purchase_orders
GROUP BY po_id, sku, supplier_id, order_date, promised_lead_time_days, actual_lead_time_days,
  received_date, qty_ordered, loaded_at
HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders', so_id, loaded_at, count(*) FROM sales_orders
GROUP BY so_id, sku, week_start_date, qty_demanded, qty_fulfilled, stockout_flag, ending_stock, loaded_at
HAVING count(*) > 1"""

RESTATED_RECORDS_SQL = """SELECT 'purchase_orders' AS table_name, po_id AS record_id, count(DISTINCT loaded_at) AS versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM purchase_orders GROUP BY po_id HAVING count(DISTINCT loaded_at) >= 2
UNION ALL
SELECT 'sales_orders', so_id, count(DISTINCT loaded_at), min(loaded_at), max(loaded_at)
FROM sales_orders GROUP BY so_id HAVING count(DISTINCT loaded_at) >= 2"""


def _constraint_violations_sql() -> str:
    """One branch for each declared rule."""
    rows = lambda t, c, rule, test: f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, count(*) AS violations FROM {t} WHERE {test}"
    parts = [rows(t, k, "primary_key", f"{k} IS NULL OR {k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)") for t, k in PRIMARY_KEYS.items()]
    parts += [rows(t, c, "foreign_key", f"{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{k} = {t}.{c})") for t, c, p, k in FOREIGN_KEYS]
    parts += [rows(t, c, "not_null", f"{c} IS NULL") for t, c in REQUIRED]
    parts += [rows(t, c, "max_length", f"length({c}) > {limit}") for t, c, limit in MAX_LENGTHS]
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE violations > 0"


CONSTRAINT_VIOLATIONS_SQL = _constraint_violations_sql()
