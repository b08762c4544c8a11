"""Periodic runs against a plain search, over small made-up texts."""

from __future__ import annotations

import random

import pytest

from stocklens.llm.periodic_runs import collapse_runs
from stocklens.llm.queries import periodic_runs

SCHEMA = "doc_id long, text string, runs string, all int"


def plain_runs(words: list, least: int, times: int) -> list[tuple]:
    """All runs as (start, length, period), by trying every period."""
    found: dict[tuple, int] = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, times * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up(rng: random.Random, letters: str) -> str:
    words: list[str] = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
        words += (part * 60)[: rng.randint(1, 60)] if rng.random() < 0.6 else part
    return rng.choice(" \n").join(words)


@pytest.mark.parametrize(("least", "times"), [(24, 3), (3, 3), (1, 4)])
def test_runs_match_plain_search(spark, least, times):
    rng = random.Random(least)
    texts = [made_up(rng, letters) for letters in ("a", "ab", "abc", "abcdefghijkl") for _ in range(40)]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [" ".join(fibonacci[-1]), " ".join("ab"[bin(i).count("1") % 2] for i in range(4096)), "", None, " \n ", "é " * 50, "x y " * 40_000, "a" * 100_000]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, texts[1], None, None), (3, texts[4], "x", 3)]
    got = collapse_runs(spark.createDataFrame(rows, SCHEMA), least, times).collect()
    assert len(got) == len(rows)
    for (doc_id, text, _, other), r in zip(rows, got, strict=True):
        words = (text or "").split()
        want = plain_runs(words, least, times) if len(words) < 10_000 else [(0, len(words), 2)]
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert (r.doc_id, r.all, r.n_words, sorted((x.start, x.length, x.period) for x in r.runs)) == (doc_id, other, len(words), want)
        assert (r.text or "").split() == [w for i, w in enumerate(words) if i not in dropped]
        assert (r.text is None) == (text is None)


def test_reported_run_has_most_periods(spark):
    # 30 words of period 5, then 24 of period 3: 8 periods against 6.
    rows = [(1, " ".join("abcde" * 6 + "xyz" * 8)), (2, "a b"), (3, None)]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (2, 30, 24, 3, 8000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[3].collapsed_sha256 == got[3].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_two_periods_are_too_few(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], SCHEMA), times=2)
