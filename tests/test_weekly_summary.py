"""The stored weekly summary against a plain recount after every batch."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from stocklens.functions.versions import BROADCAST_KEYS
from stocklens.plans.storage import run_dir
from stocklens.plans.summaries import refresh_weekly_summary, summary_store
from stocklens.sources.tables import ddl

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(6)]


def recount(versions: dict) -> set[tuple]:
    groups = defaultdict(list)
    for r in versions.values():
        groups[r[1], r[2]].append(r)
    number = lambda values: sum(v for v in values if v is not None)
    return {
        (sku, week, len(own), sum(r[5] == 1 for r in own), number(r[3] for r in own), number(r[4] for r in own), number(None if None in (r[3], r[4]) else r[3] - r[4] for r in own))
        for (sku, week), own in groups.items()
    }


@pytest.mark.parametrize("broadcast_keys", [BROADCAST_KEYS, 12])
def test_summary_follows_moving_records(spark, broadcast_keys):
    rng = random.Random(11)
    store, versions = summary_store(spark, run_dir(spark, "test-summary")), {}
    for number in range(5):
        batch = []
        for _ in range(30):
            # Some rows restate a record, under another SKU or week; some arrive after a newer version.
            loaded = dt.datetime(2024, 1, 1 + 5 * number + rng.randint(-3, 3) if number else 4, tzinfo=dt.timezone.utc)
            some = lambda most: rng.choice([None, *range(most)])
            batch.append((rng.randint(0, 60), rng.choice(["A", "B", "a ", None]), rng.choice([*WEEKS[number : number + 2], None]), some(9), some(5), some(3), 1, loaded))
        batch = list({(r[0], r[7]): r for r in batch}.values())
        batch += batch[:3]
        before = store.partitions()
        touched = refresh_weekly_summary(store, spark.createDataFrame(batch, ddl("sales_orders")), broadcast_keys)
        for r in batch:
            if r[0] not in versions or versions[r[0]][7] < r[7]:
                versions[r[0]] = r
        assert {tuple(r[c] for c in ("sku", "week_start_date", "records", "stockout_records", "units_demanded", "units_fulfilled", "units_lost")) for r in store.read("summary").collect()} == recount(versions)
        after = store.partitions()
        assert all(after[week] == change for week, change in before.items() if week not in touched)
        assert refresh_weekly_summary(store, spark.createDataFrame(batch, ddl("sales_orders"))) == []
        assert store.partitions() == after


def test_emptied_week_disappears(spark):
    store = summary_store(spark, run_dir(spark, "test-summary"))
    assert store.read("summary") is None
    row = lambda week, day: [(1, "A", week, 5, 3, 1, 0, dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc))]
    assert refresh_weekly_summary(store, spark.createDataFrame(row(WEEKS[0], 1), ddl("sales_orders"))) == [WEEKS[0]]
    assert set(refresh_weekly_summary(store, spark.createDataFrame(row(None, 2), ddl("sales_orders")))) == {WEEKS[0], None}
    assert [(r.sku, r.week_start_date, r.units_lost) for r in store.read("summary").collect()] == [("A", None, 2)]
    assert refresh_weekly_summary(store, spark.createDataFrame([], ddl("sales_orders"))) == []


def test_late_rows_do_not_rewrite_the_records_of_their_week(spark):
    store = summary_store(spark, run_dir(spark, "test-summary"))
    row = lambda so_id, sku, day: (so_id, sku, WEEKS[0], 5, 3, 1, 0, dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc))
    refresh_weekly_summary(store, spark.createDataFrame([row(i, f"S{i}", 1) for i in range(40)], ddl("sales_orders")))
    # One restated record and one late one.
    assert refresh_weekly_summary(store, spark.createDataFrame([row(7, "S8", 2), row(90, "S9", 2)], ddl("sales_orders"))) == [WEEKS[0]]
    assert sorted(r.so_id for r in spark.read.parquet(f"{store.root}/records").where("change = 2").collect()) == [7, 90]
    records = {r.sku: r.records for r in store.read("summary").collect()}
    assert records == {f"S{i}": 2 if i in (8, 9) else 1 for i in range(40) if i != 7}
