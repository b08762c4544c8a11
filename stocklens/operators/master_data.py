"""Suppliers and categories that are registered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.sqltext import typed_cte as _cte
from stocklens.operators.labels import name_key


def merged_ids(table: DataFrame, key: str, name: str) -> DataFrame:
    """``merged_id`` and ``kept_id`` for each row of ``table`` that another row
    with a smaller id repeats: their names match once letter case and white
    space are ignored. Rows without a name match none."""
    named = table.select(key, name_key(F.col(name)).alias("name")).where("name <> ''")
    kept = named.groupBy("name").agg(F.min(key).alias("kept_id"), F.count("*").alias("rows")).where("rows > 1")
    return named.join(kept, "name").where(F.col(key) > F.col("kept_id")).select(F.col(key).alias("merged_id"), "kept_id")


def without_merged(table: DataFrame, key: str, merged: DataFrame) -> DataFrame:
    """``table`` without the rows that were merged into others."""
    return table.join(merged, table[key] == merged["merged_id"], "left_anti")


def with_kept_ids(table: DataFrame, key: str, merged: DataFrame) -> DataFrame:
    """``table`` with each merged id in column ``key`` replaced by the id that
    stays. Only merged ids are on the other side of the join, so it is small
    beside ``table``, and a supplier with many rows doesn't go to one task."""
    new = merged.select(F.struct("merged_id", "kept_id").alias("merge"))
    joined = table.join(new, table[key] == new["merge.merged_id"], "left")
    return joined.select(*[F.coalesce("merge.kept_id", table[c]).alias(c) if c == key else table[c] for c in table.columns])


def references_changed(merged: DataFrame, key: str, tables: list[DataFrame]) -> DataFrame:
    """``merged`` with the number of rows in ``tables`` whose ``key`` is a
    merged id."""
    counts = reduce(DataFrame.unionByName, [t.groupBy(key).agg(F.count("*").alias("rows")) for t in tables])
    found = counts.groupBy(F.col(key).alias("merged_id")).agg(F.sum("rows").alias("rows"))
    return merged.join(found, "merged_id", "left").select("merged_id", "kept_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("references_changed"))


def _merges(table: str, key: str, name: str) -> str:
    clean = rf"lower(trim(regexp_replace({name}, '[\s\p{{Z}}\x0b\x{{85}}]+', ' ', 'g')))"
    return f"""(SELECT {key} AS merged_id, kept_id FROM (SELECT {key}, min({key}) OVER (PARTITION BY {clean}) AS kept_id FROM {table} WHERE {clean} <> '') WHERE {key} <> kept_id)"""


MERGE_DUPLICATE_MASTER_DATA_SQL = f"""{_cte("categories", "suppliers", "products", "purchase_orders", "supplier_invoices")},
r AS (SELECT 'categories' AS table_name, category_id AS id FROM p UNION ALL SELECT 'suppliers', supplier_id FROM p
      UNION ALL SELECT 'suppliers', supplier_id FROM po UNION ALL SELECT 'suppliers', supplier_id FROM si),
m AS (SELECT 'categories' AS table_name, * FROM {_merges("c", "category_id", "category_name")}
      UNION ALL SELECT 'suppliers', * FROM {_merges("su", "supplier_id", "supplier_name")})
SELECT m.table_name, m.merged_id, m.kept_id, count(r.id) AS references_changed
FROM m LEFT JOIN r ON r.table_name = m.table_name AND r.id = m.merged_id GROUP BY ALL"""
