"""Repeated passages and strings against brute force over small made-up texts."""

from __future__ import annotations

import random

import pytest

from stocklens.llm.substring_dedup import drop_repeated_passages
from stocklens.llm.suffix_dedup import drop_repeated_strings, front_coded, merged

SCHEMA = "doc_id long, text string, parts string, all int"


def made_up(seed: int, join: str, pieces: int) -> list[tuple]:
    """Texts that share passages, with copies, repeats inside a text and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 3)))
    shared = [join.join(word() for _ in range(rng.randint(5, 60))) for _ in range(6)]
    texts = [join.join(rng.choice(shared) if rng.random() < 0.5 else join.join(word() for _ in range(9)) for _ in range(rng.randint(1, pieces))) for _ in range(40)]
    texts += texts[:5] + [texts[0]] * 12 + ["", None, "a", " \n\t ", "a " * 90, "é" * 300]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], rows[0], (None, texts[1], None, None), (None, texts[2], None, None), (None, None, None, None)]


def brute_passages(rows: list[tuple], n: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = (text or "").encode().split()
        cut = set()
        for i in range(len(words) - n + 1):
            run = tuple(words[i : i + n])
            if run in seen:
                cut.update(range(i, i + n))
            seen.add(run)
        out[doc_id, text] = (len(words), len(cut), [w.decode() for i, w in enumerate(words) if i not in cut])
    return out


@pytest.mark.parametrize(("seed", "n"), [(1, 4), (2, 8), (3, 20)])
def test_repeated_passages_match_brute_force(spark, seed, n):
    rows = [r for r in made_up(seed, " ", 8) if r[0] is not None]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), words=n).collect()
    texts = dict((r[0], r[1]) for r in rows)
    want = brute_passages(rows, n)
    assert len(got) == len(rows)
    for r in got:
        n_words, n_removed, kept = want[r.doc_id, texts[r.doc_id]]
        assert (r.n_words, r.n_removed, (r.text or "").split()) == (n_words, n_removed, kept)
        assert (r.text is None) == (texts[r.doc_id] is None)


@pytest.mark.parametrize(("seed", "n", "most"), [(1, 12, 10**6), (2, 40, 10**6), (3, 40, 2), (4, 60, 10**6)])
def test_repeated_strings_match_brute_force(spark, seed, n, most):
    rows = made_up(seed, " ", 8)
    starts: dict[bytes, int] = {}
    for r in rows:
        t = (r[1] or "").encode()
        for i in range(len(t) - n + 1):
            starts[t[i : i + n]] = starts.get(t[i : i + n], 0) + 1
    want = []
    for r in rows:
        t = (r[1] or "").encode()
        cut = {j for i in range(len(t) - n + 1) if starts[t[i : i + n]] > 1 for j in range(i, i + n)}
        runs = sum(j - 1 not in cut for j in cut)
        want.append((r[0], len(t), len(cut), runs, bytes(b for j, b in enumerate(t) if j not in cut)))
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_strings(frame, length=n, most=most).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(empty).collect() == []
    assert drop_repeated_strings(empty).collect() == []


@pytest.mark.parametrize("n_runs", [1, 2, 3, 7])
def test_merging_front_coded_runs_sorts(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(0, 30))) for _ in range(n_runs)]
    out, last = [], b""
    for run, i, shared in merged([front_coded(r) for r in runs]):
        s = runs[run][i]
        assert last[:shared] == s[:shared]
        assert len(last) == shared or len(s) == shared or last[shared] != s[shared]
        out.append(s)
        last = s
    assert out == sorted(s for r in runs for s in r)
