"""Publishing replaces all tables or none."""

from __future__ import annotations

import pytest

from stocklens.plans import loading
from stocklens.sources.tables import TABLE_NAMES, ddl


def _tables(spark, warehouses: int):
    # Made-up rows: a few warehouses and otherwise empty tables break no rule.
    tables = {t: spark.createDataFrame([], ddl(t)) for t in TABLE_NAMES}
    tables["warehouses"] = spark.createDataFrame([(i, f"W{i}", "Lille") for i in range(warehouses)], ddl("warehouses"))
    return tables


def test_a_failed_write_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    assert all(r.published for r in loading.publish(_tables(spark, 3), store).collect())
    assert {t: df.count() for t, df in loading.published_tables(spark, store).items()}["warehouses"] == 3

    write, calls = loading.write_table, []

    def failing(df, path, *args):
        calls.append(path)
        if len(calls) == 4:
            raise OSError("disk full")
        return write(df, path, *args)

    monkeypatch.setattr(loading, "write_table", failing)
    with pytest.raises(OSError):
        loading.publish(_tables(spark, 5), store)
    monkeypatch.undo()
    assert loading.published_tables(spark, store)["warehouses"].count() == 3
    loading.publish(_tables(spark, 5), store)
    assert loading.published_tables(spark, store)["warehouses"].count() == 5


def test_a_broken_rule_publishes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    loading.publish(_tables(spark, 3), store)
    tables = _tables(spark, 0)
    tables["warehouses"] = spark.createDataFrame([(1, "A", "B"), (1, "A", "B")], ddl("warehouses"))
    assert not any(r.published for r in loading.publish(tables, store).collect())
    assert loading.published_tables(spark, store)["warehouses"].count() == 3
