"""Merging batches of record versions, and figures kept from the change
alone, against merging and aggregating everything at once."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stocklens.functions.versions import BROADCAST_KEYS, changed_versions, current_versions, replaced_versions
from stocklens.streaming.feeds import sku_lost_figures, supplier_figures

PO = ("po_id string, supplier_id string, actual_lead_time_days int, "
      "promised_lead_time_days int, loaded_at timestamp")
SO = "so_id string, sku string, qty_demanded int, qty_fulfilled int, stockout_flag int, loaded_at timestamp"


def _t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def merge_batch(stored, batch, key, **options):
    """The current rows after a batch, the versions it replaced and the rows
    it changed."""
    changed = changed_versions(stored, batch, key, **options)
    new = changed.drop("replaced")
    return current_versions(new if stored is None else stored.unionByName(new), key), replaced_versions(changed, key), new


@pytest.mark.parametrize("broadcast_keys", [BROADCAST_KEYS, 0])
def test_merge_batch_equals_newest_of_all(spark, broadcast_keys):
    first = spark.createDataFrame([
        ("p1", "s1", 5, 4, _t(1)),
        ("p2", "s1", None, 4, _t(1)),
        (None, "s2", 3, 3, _t(1)),
        ("p3", "s2", 9, 4, _t(2)),
    ], PO)
    second = spark.createDataFrame([
        ("p1", "s2", 6, 4, _t(3)),   # restated under another supplier
        ("p2", "s1", 2, 4, _t(3)),   # lead time now known
        (None, "s2", 7, 3, _t(3)),   # null key is a key of its own
        ("p3", "s1", 1, 1, _t(1)),   # older than the stored version: ignored
        ("p4", "s3", 2, 2, _t(3)),
        ("p4", "s3", 2, 2, _t(3)),   # exact repeat
    ], PO)
    snapshot, _, _ = merge_batch(None, first, "po_id")
    merged, before, after = merge_batch(snapshot, second, "po_id", broadcast_keys=broadcast_keys)
    assert _same(merged, current_versions(first.unionByName(second), "po_id"))
    assert merged.count() == 5
    # Merging the same batch again changes nothing.
    again, replaced, changed = merge_batch(merged, second, "po_id")
    assert _same(again, merged) and replaced.isEmpty() and changed.isEmpty()
    # The one older row is not among the changes.
    assert after.count() == 4 and before.count() == 3
    # Figures updated from the change equal figures of the whole snapshot.
    parts = supplier_figures.update(None, None, snapshot)
    kept = supplier_figures.finish(supplier_figures.update(parts, before, after))
    assert _same(kept, supplier_figures.of(merged))
    rows = {r.supplier_id: r for r in kept.collect()}
    assert rows["s1"].orders == 1 and rows["s1"].late_orders == 0
    assert rows["s2"].orders == 3 and rows["s2"].late_orders == 3


def test_large_batch_of_new_records_leaves_stored_rows_in_place(spark, capsys):
    stored = spark.createDataFrame([(f"a{i}", "k", 5, 2, 1, _t(1)) for i in range(50)], SO)
    batch = spark.createDataFrame([(f"b{i}", "k", 5, 2, 1, _t(2)) for i in range(50)] + [("a7", "k", 4, 2, 1, _t(2))], SO)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changed = changed_versions(stored, batch, "so_id", broadcast_keys=10)
        capsys.readouterr()
        changed.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert changed.count() == 51
        assert [(r.so_id, r.qty_demanded) for r in replaced_versions(changed, "so_id").collect()] == [("a7", 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_group_emptied_by_restatements_is_dropped(spark):
    first = spark.createDataFrame([("a", "k1", 5, 2, 1, _t(1)), ("b", "k2", 3, 3, 0, _t(1))], SO)
    second = spark.createDataFrame([("a", "k2", None, 2, 1, _t(2))], SO)
    snapshot, _, _ = merge_batch(None, first, "so_id")
    merged, before, after = merge_batch(snapshot, second, "so_id")
    parts = sku_lost_figures.update(sku_lost_figures.update(None, None, snapshot), before, after)
    kept = sku_lost_figures.finish(parts)
    assert _same(kept, sku_lost_figures.of(merged))
    assert [(r.sku, r.records, r.units_lost, r.stockout_records) for r in kept.collect()] == [("k2", 2, 0, 1)]


def test_units_lost_stay_null_when_no_current_record_has_both_quantities(spark):
    first = spark.createDataFrame([("a", "k1", 5, 2, 1, _t(1))], SO)
    second = spark.createDataFrame([("a", "k1", None, 2, 1, _t(2))], SO)
    snapshot, _, _ = merge_batch(None, first, "so_id")
    merged, before, after = merge_batch(snapshot, second, "so_id")
    parts = sku_lost_figures.update(sku_lost_figures.update(None, None, snapshot), before, after)
    [row] = sku_lost_figures.finish(parts).collect()
    assert (row.records, row.units_lost) == (1, None)


_row = st.tuples(
    st.sampled_from(["p1", "p2", "p3", None]),
    st.sampled_from(["s1", "s2", None]),
    st.one_of(st.none(), st.integers(0, 20)),
    st.integers(0, 20),
    st.integers(1, 4),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches=st.lists(st.lists(_row, min_size=1, max_size=6), min_size=1, max_size=3))
def test_batches_merged_in_turn_equal_one_merge_of_all(spark, batches):
    # Small keys, suppliers and load days make repeats, ties and restatements
    # that move a record between suppliers common.
    frames = [
        spark.createDataFrame([(k, s, a, p, _t(d)) for k, s, a, p, d in rows], PO) for rows in batches
    ]
    snapshot, parts = None, None
    for frame in frames:
        snapshot, before, after = merge_batch(snapshot, frame, "po_id")
        snapshot = spark.createDataFrame(snapshot.collect(), snapshot.schema)
        parts = supplier_figures.update(parts, before, after)
        parts = spark.createDataFrame(parts.collect(), parts.schema)
    everything = frames[0]
    for frame in frames[1:]:
        everything = everything.unionByName(frame)
    whole = current_versions(everything, "po_id")
    assert _same(snapshot, whole)
    assert _same(supplier_figures.finish(parts), supplier_figures.of(whole))
