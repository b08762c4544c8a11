"""Cleaning free-text labels: supplier name groups and one spelling per
product label.

Both reduce the data to one row per distinct label first, decide there, and
join the decision back; the distinct labels are few, so Spark broadcasts
that side on its own when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Unicode white space, as Java regular expressions see it.
_WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def name_key(c: Column) -> Column:
    """Trim, collapse inner runs of white space to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_ws(c), rf"{_WS}+", " "))


def supplier_name_groups(suppliers: DataFrame) -> DataFrame:
    """Group supplier ids whose names match once white space and case are
    ignored; each group is represented by its smallest id."""
    s = suppliers.select("supplier_id", "supplier_name", name_key(F.col("supplier_name")).alias("name_key"))
    s = s.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    g = s.groupBy("name_key").agg(
        F.min("supplier_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return s.join(g, "name_key").select("supplier_id", "supplier_name", "name_key", "group_id", "group_size")


LABEL_COLUMNS = ("shipping_carriers", "transportation_modes", "inspection_results", "routes")


def canonical_spellings(products: DataFrame, column: str) -> DataFrame:
    """``_key`` (trimmed, lower-cased) and ``_canon``: the trimmed spelling
    found on most products, ties to the smallest in code-point order."""
    trimmed = strip_ws(F.col(column))
    t = products.select(trimmed.alias("_trim")).where(F.col("_trim").isNotNull() & (F.col("_trim") != ""))
    counts = t.groupBy("_trim").agg(F.count(F.lit(1)).alias("_n")).withColumn("_key", F.lower("_trim"))
    w = Window.partitionBy("_key").orderBy(F.col("_n").desc(), F.col("_trim").asc())
    return counts.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").select(
        "_key", F.col("_trim").alias("_canon")
    )


def standardize_product_labels(products: DataFrame) -> DataFrame:
    """One spelling per label in carrier, transport mode, inspection result
    and route; blank values become null."""
    out = products.select("sku", *LABEL_COLUMNS)
    for column in LABEL_COLUMNS:
        canon = canonical_spellings(products, column).withColumnRenamed("_key", f"_k_{column}")
        out = out.withColumn(f"_k_{column}", F.lower(strip_ws(F.col(column))))
        out = out.join(canon, f"_k_{column}", "left").withColumn(column, F.col("_canon")).drop(
            "_canon", f"_k_{column}"
        )
    return out.select("sku", *LABEL_COLUMNS)
