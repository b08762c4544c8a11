"""Mixing sources, checked against plain sums over small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from stocklens.llm.curriculum import in_training_order, mix_sources

SCHEMA = "doc_id long, text string, source string, time string, size int"
SCHEDULE = "source string, weights array<double>"


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    sources = ["a"] * 6 + ["b", "c", None, ""]
    rows = [(i, rng.choice([" ", "\n\n", "\t \r"]).join(["wé"] * rng.randint(0, 60)), rng.choice(sources), "x", i) for i in range(400)]
    rows += [(400, None, "a", None, None), (401, "", "b", None, None), (402, " \n ", "c", "x", 1), (403, "one", "not in the schedule", "x", 1), (404, "w " * 5000, "a", "x", 1)]
    return rows + [rows[0], rows[0], (5, "another text", "b", "x", 1), (None, "no id", "c", "x", 1)]


def plain_targets(sizes: dict, weights: dict, total: float, limit: int) -> dict:
    """Targets by sharing out again and again what is above the limit."""
    full: set = set()
    while True:
        left = total - sum(limit * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: limit * sizes[s] if s in full else left * weights[s] / weight if weight else 0 for s in sizes}
        above = {s for s in sizes if targets[s] > limit * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize(("share", "limit"), [(1.5, 2), (0.3, 2), (1.0, 1), (2.9, 3)])
def test_targets_and_times(spark, share, limit):
    rows = made_up(3)
    schedule = [("a", [3.0, 0.0]), ("b", [0.0, 1.0, 5.0]), ("c", [2.0]), (None, [1.0, 1.0]), ("", [0.0, 4.0, 0.0]), ("empty", [1.0])]
    areas = {"a": 1.5, "b": 1.75, "c": 2.0, None: 1.0, "": 2.0, "not in the schedule": 0.0}
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(schedule, SCHEDULE), share, limit).collect()
    sizes: dict = defaultdict(int)
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    assert sorted((r.doc_id or -1, r.size, r.source or "") for r in got) == sorted((r[0] or -1, len((r[1] or "").split()), r[2] or "") for r in rows)
    want = plain_targets(sizes, areas, share * sum(sizes.values()), limit)
    taken: dict = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(want[r.source])
        assert r.source_size == sizes[r.source]
        assert 0 <= r.taken <= limit * r.size
        assert (len(r.times) > 0) == (r.taken > 0) and r.times == sorted(r.times)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    firsts = [r.times[0] if r.times else 2 for r in got]
    assert firsts == sorted(firsts) and all(0 <= t <= 1 for r in got for t in r.times)
    # By half time as much of a source is taken as its schedule has by then.
    half = {"a": 0.75, "b": 1 / 7, "c": 0.5, None: 0.5, "": 0.5}
    for source, share_by_half in half.items():
        own = [r for r in got if r.source == source]
        by_half = sum(r.taken * sum(t <= 0.5 for t in r.times) / len(r.times) for r in own if r.times)
        assert by_half == pytest.approx(share_by_half * want[source], abs=5100 if source == "a" else 130)


def test_reruns_agree_and_texts_come_in_order(spark):
    rows = made_up(4)
    schedule = spark.createDataFrame([("a", [1.0, 3.0]), ("b", [2.0])], SCHEDULE)
    frames = [spark.createDataFrame(some, SCHEMA) for some in (rows, rows[::-1])]
    first, again = (mix_sources(f, schedule, 0.9) for f in frames)
    assert first.collect() == again.collect()
    texts = in_training_order(frames[0], first).collect()
    assert len(texts) == sum(len(r.times) for r in first.collect())
    assert [r.time for r in texts] == sorted(r.time for r in texts)
    assert {r.size for r in texts if r.doc_id == 404} <= {1}


def test_no_rows(spark):
    none, schedule = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a", [1.0])], SCHEDULE)
    assert mix_sources(none, schedule).collect() == []
    assert in_training_order(none, mix_sources(none, schedule)).collect() == []
