"""The trie of shared beginnings against plain dictionaries, over made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stocklens.llm.prefix_trie import prefix_trie
from stocklens.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, place int, n string"


def plain_trie(conversations: dict[int, list]) -> set[tuple]:
    members, kids, leaves, saved = (defaultdict(kind) for kind in (list, int, int, int))
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for k in members:
        if k:
            kids[k[:-1]] += 1
    for k, own in members.items():
        for d in range(len(k) + 1):
            saved[k[:d]] += (len(own) - 1) * len(k[-1][1]) if k else 0
            leaves[k[:d]] += k not in kids
    ends = lambda k: ",".join(str(c) for c in members[k] if len(conversations[c]) == len(k))
    return {
        (m[0], len(k), members[k[:-1]][0] if k else None, len(m), kids.get(k, 0), leaves[k], saved[k], hashlib.sha256(ends(k).encode()).hexdigest())
        for k, m in list(members.items())
    }


@pytest.mark.parametrize(("seed", "longest"), [(1, 3), (2, 9), (3, 40)])
def test_trie_matches_dictionaries(spark, seed, longest):
    rng = random.Random(seed)
    # Turns made up for the test: two roles and few texts, so that many beginnings are shared.
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "so", "é", "", None]))
    models = [[turn() for _ in range(rng.randint(1, longest))] for _ in range(6)]
    conversations = {}
    for c in [*range(0, 60), 9000, 70_000]:
        own = rng.choice(models)
        conversations[c] = own[: rng.randint(1, len(own))] + [turn() for _ in range(rng.choice([0, 0, 1, 3]))]
    conversations[61] = [("user", "long " * 20_000)] * 3
    rows = [(c, None if i == 0 else 3 * i - 5000, *t, i, "x") for c, own in conversations.items() for i, t in enumerate(own)]
    rng.shuffle(rows)
    plain = {c: [(r or "", t or "") for r, t in own] for c, own in conversations.items()} | {500: [], 501: []}
    got = shared_beginnings(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in plain], "conv_id long")).collect()
    assert {tuple(r) for r in got} == plain_trie(plain)


def test_one_very_long_conversation(spark):
    rows = [(c, i, "user", "same" if i < 2000 else f"{c}", 1, "x") for c in (1, 2) for i in range(3000)]
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()}
    assert len(nodes) == 1 + 2000 + 2 * 1000
    assert nodes[1, 2000].n_leaves == nodes[1, 0].n_leaves == nodes[1, 2000].n_children == 2
    assert (nodes[1, 0].saved_tokens, nodes[1, 1000].saved_tokens, nodes[2, 2001].saved_tokens) == (8000, 4 * 1001, 0)


def test_repeated_rows_are_turns_and_nothing_gives_nothing(spark):
    rows = [(1, 0, "user", "a", 1, "x")] * 3
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.depth for r in trie.nodes.collect()) == [0, 1, 2, 3]
    nothing = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nothing.nodes.collect() == nothing.ends.collect() == []
    only_ids = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7,), (4,)], "conv_id long"))
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves) for r in only_ids.nodes.collect()] == [(4, 0, 2, 0, 1)]
