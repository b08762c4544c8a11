"""Near duplicates and benchmark passages against brute force over made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from stocklens.llm.components import components
from stocklens.llm.decontamination import benchmark_hits, drop_contaminated
from stocklens.llm.simhash import close_links, drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, row string, all int"


def roots(nodes, linked) -> dict:
    """Least reachable node of each, by repeated relabelling."""
    root = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                moved = True
    return root


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(("seed", "crowd", "distance"), [(1, 50, 4), (2, 2, 4), (3, 1, 4), (4, 1, 3)])
def test_near_duplicate_groups_match_brute_force(spark, seed, crowd, distance):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcÄé") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(60)]
    for base in texts[:6]:
        for _ in range(25):
            words = base.split()
            words[rng.randrange(len(words))] = word().upper()
            texts.append(" \n".join(words))
    texts += [None, "", " ", *texts[:3], texts[0].upper()]
    rows = [(i + 3, t, "x", i) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[7], None, None), (None, "alone with no id at all", None, None)]
    rng.shuffle(rows)
    prints = [simhash(r[1]) for r in rows]
    close = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= distance]
    assert len(close) > 5
    root = roots(set(prints), close)
    least = {}
    for r, p in zip(rows, prints, strict=True):
        if r[0] is not None:
            least[root[p]] = min(least.get(root[p], r[0]), r[0])
    want = sorted(((r[0], f"{p:016x}", least.get(root[p])) for r, p in zip(rows, prints, strict=True)), key=repr)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(frame, distance=distance, crowd=crowd).collect()
    assert sorted(((g.doc_id, f"{g.fingerprint % 2**64:016x}", g.component_id) for g in got), key=repr) == want
    kept = drop_near_duplicates(frame, distance=distance).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(least.values())
    assert sum(r.doc_id is None for r in kept) == len(set(root.values())) - len(least)


@pytest.mark.parametrize("distance", [1, 3])
def test_links_in_crowded_buckets_match_brute_force(spark, distance):
    rng = random.Random(distance)
    # A chain in which the middle two both have a lesser neighbour that is too far from the other.
    prints = {0b1000, 0b1100, 0b1101, 0b0101}
    for _ in range(40):
        base = rng.getrandbits(63)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, distance))) for _ in range(6)}
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
    got = [tuple(r) for r in close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance, 1).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in got)
    assert roots(prints, got) == roots(prints, close)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 120)] + [(500, i) for i in range(501, 800)] + [(900, 900), (-5, 1000), (1000, -9)]
    rng.shuffle(links)
    want = roots({n for a, b in links if a != b for n in (a, b)}, links[:0] + [x for x in links if x[0] != x[1]])
    assert dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect())) == want


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize(("seed", "n"), [(1, 3), (2, 5), (3, 10)])
def test_benchmark_hits_match_brute_force(spark, seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abÉ7") for _ in range(rng.randint(1, 2)))
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 3 * n)))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "?!"), (15, items[0][1]), (None, "zz zz zz"), (16, "a a a a a a a a a a a a")]
    texts = []
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 6)))]
        for _ in range(rng.randint(0, 3)):
            cut = (rng.choice(items)[1] or "").split()
            parts.append(rng.choice([", ", "-", "\n"]).join(cut[rng.randint(0, 2) :]))
        texts.append(" ".join(parts).upper() if rng.random() < 0.3 else " ".join(parts))
    texts += ["", None, "...", "A " * 40]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, texts[1], None, None), (None, texts[1], None, None)]
    want = []
    for doc_id, text, *_ in rows:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            for i in range(max(1, len(own) - n + 1) if own else 0):
                run = own[i : i + n]
                for j in range(len(words) - len(run) + 1):
                    if words[j : j + len(run)] == run:
                        hit.update(range(j, j + len(run)))
                        found.add(str(item))
        want.append((doc_id, len(words), len(hit), sorted(found - {"None"})))
    frame = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(frame, benchmark, n).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    left = drop_contaminated(frame, benchmark, n)
    assert left.columns == frame.columns
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted((w[0] for w in want if not w[2]), key=repr)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    assert drop_near_duplicates(empty).collect() == []
    assert benchmark_hits(empty, items).collect() == []
    one = spark.createDataFrame([(1, "some words", "", 1)], SCHEMA)
    assert [r.n_hit for r in benchmark_hits(one, items.limit(0)).collect()] == [0]
