"""Declared rules on small tables made up for the test, with counts worked out by hand."""

from __future__ import annotations

from stocklens.operators.validation import constraint_violations, quarantine_counts, split_invalid_rows
from stocklens.sources.tables import DECLARED_TYPES, TABLE_NAMES, ddl


def made_up(spark) -> dict:
    def table(name: str, rows: list[dict]):
        columns = [c for c, _ in DECLARED_TYPES[name]]
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ddl(name))

    rows = {
        "categories": [{"category_id": 1, "category_name": "a"}, {"category_id": 1, "category_name": "b" * 51}, {"category_id": 2}, {"category_name": "c"}],
        "suppliers": [{"supplier_id": 7, "supplier_name": "s"}],
        "warehouses": [{"warehouse_id": 3, "city": "é" * 50}],
        # A reference differs from its parent by case alone; a null one is allowed.
        "products": [{"sku": "A", "category_id": 1, "supplier_id": 7, "warehouse_id": 3}, {"sku": "B", "category_id": 9}, {"sku": "C" * 11, "supplier_id": 8}],
        "purchase_orders": [{"po_id": 1, "sku": "A"}, {"po_id": 1, "sku": "a"}, {"po_id": 1, "sku": "a"}, {"po_id": 2, "sku": "A ", "supplier_id": -1}],
        "sales_orders": [{"so_id": 1, "sku": "A"}, {"so_id": 2}],
    }
    return {name: table(name, rows[name]) for name in TABLE_NAMES}


def test_violations_are_counted_by_row(spark):
    assert {tuple(r) for r in constraint_violations(made_up(spark)).collect()} == {
        ("categories", "category_id", "primary_key", 3), ("categories", "category_name", "not_null", 1), ("categories", "category_name", "max_length", 1),
        ("products", "sku", "max_length", 1), ("products", "category_id", "foreign_key", 1), ("products", "supplier_id", "foreign_key", 1),
        ("purchase_orders", "po_id", "primary_key", 3), ("purchase_orders", "sku", "foreign_key", 3), ("purchase_orders", "supplier_id", "foreign_key", 1),
    }


def test_each_row_is_valid_or_quarantined_with_its_rules(spark):
    tables = made_up(spark)
    split = {name: split_invalid_rows(tables, name) for name in TABLE_NAMES}
    valid = {name: good.count() for name, (good, _) in split.items()}
    assert valid == {"categories": 0, "suppliers": 1, "warehouses": 1, "products": 1, "purchase_orders": 0, "sales_orders": 2}
    orders = {(r.po_id, r.sku): sorted(r.broken_rules) for r in split["purchase_orders"][1].collect()}
    assert orders == {(1, "A"): ["primary_key"], (1, "a"): ["foreign_key", "primary_key"], (2, "A "): ["foreign_key"]}
    counts = {(r.table_name, r.rule): r.rows_quarantined for r in quarantine_counts({name: bad for name, (_, bad) in split.items()}).collect()}
    assert counts["purchase_orders", "foreign_key"] == 3 and counts["categories", "primary_key"] == 3
