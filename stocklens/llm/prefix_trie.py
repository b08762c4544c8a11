"""The tree of all beginnings that conversations share.

Built by van Emde Boas recursion. A conversation is cut at half its depth. The
part above belongs to an upper trie, the part below to a trie that hangs from
it, under the name of the part above. Both are cut again in the same way down
to single turns. Named that way, no cut depends on another, so Spark makes
those of all levels at once: a turn takes part in one cut for each level, not
in one for each turn above it. Totals go the way back: what the part below a
cut holds is grafted onto every turn above it.

A name is made of two 64-bit hashes of all turns that it stands for, each with
its place. As a sum without carry, it needs no order, and a very long
conversation needs no task of its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.corpus import stored

#: Turn numbers in one part of a conversation, so that no task gets all of a long one.
PART = 1024

LEVELS = "sequence(0, int(log2(n)) + 1)"
#: The cuts that a turn lies above, with something below them, and those that it lies below.
ABOVE = f"explode(filter({LEVELS}, k -> (shiftright(place, k) & 1) = 0 and shiftleft(shiftright(place, k) + 1, k) < n)) as k"
BELOW = f"explode_outer(filter({LEVELS}, k -> (shiftright(place, k) & 1) = 1)) as k"
CUT = "shiftright(place, k + 1) as cut"


class Trie(NamedTuple):
    """``nodes`` and ``ends``, see ``prefix_trie``."""

    nodes: DataFrame
    ends: DataFrame


def with_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text, ...) with the hashes ``a`` and
    ``b`` of role and text; null is empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.withColumns({"a": F.xxhash64(role, text), "b": F.xxhash64(text, role)})


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, a, b, ...) with ``place``, which counts the
    turns of a conversation from 0 in the order of ``turn``, null first. Turns
    with one number are in a fixed order that depends on their role and text."""
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62))))
    sizes = turns.groupBy("conv_id", "part").agg(F.count("*").alias("size_of_part"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("conv_id", "part", F.coalesce(F.sum("size_of_part").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    return turns.join(before, ["conv_id", "part"]).withColumn("place", F.row_number().over(own) - 1 + F.col("before")).drop("part", "before")


def name(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def with_names(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, place, n, a, b, size) with ``parent``, the name of
    all turns before each, and ``node``, the name of those and itself."""
    pieces = turns.selectExpr("conv_id", ABOVE, "place", "a", "b")
    pieces = pieces.groupBy("conv_id", "k", F.expr(CUT)).agg(F.bit_xor("a").alias("above_a"), F.bit_xor("b").alias("above_b"))
    hanging = turns.selectExpr("*", BELOW).selectExpr("*", CUT).join(pieces, ["conv_id", "k", "cut"], "left")
    before = [F.coalesce(F.bit_xor(f"above_{x}"), F.lit(0)).alias(f"before_{x}") for x in "ab"]
    named = hanging.groupBy("conv_id", "place", "n", "a", "b", "size").agg(*before)
    own = [F.col(x).bitwiseXOR(F.col(f"before_{x}")) for x in "ab"]
    return named.select("conv_id", "place", "n", "size", name(*[F.col(f"before_{x}") for x in "ab"]).alias("parent"), name(*own).alias("node"))


def totals_below(turns: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node with others below it the sums of their ``saved`` and
    ``leaf``. Each node counts in one conversation only, its ``conv_id``."""
    grafts = nodes.select("conv_id", (F.col("depth") - 1).alias("place"), F.col("depth").alias("n"), "saved", "leaf")
    grafts = grafts.selectExpr("*", BELOW).groupBy("conv_id", "k", F.expr(CUT)).agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    above = turns.selectExpr("conv_id", "node", "place", ABOVE).selectExpr("conv_id", "node", "k", CUT)
    return above.join(grafts, ["conv_id", "k", "cut"]).groupBy("node").agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, see ``numbered``; a null role or text
    is empty, and equal rows are turns of their own. ``conversations``
    (conv_id) may name more conversations, which have no turns.

    ``nodes`` has one row for each different beginning of a conversation, the
    empty one included if there is any conversation: ``node`` (its name),
    ``depth`` (its turns), ``conv_id`` (the smallest with that beginning),
    ``parent_conv_id`` (that of the beginning one turn shorter, null for the
    empty one), ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (beginnings in its subtree, itself included, that nothing
    continues) and ``saved_tokens``: the characters that need not be processed
    again if each turn in its subtree is processed once for all conversations.
    ``ends`` has the ``node`` at which each ``conv_id`` ends.
    """
    size = F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long").alias("size")
    hashed = with_hashes(turns).select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "a", "b", size)
    in_place = {"a": F.xxhash64("place", "a", "b"), "b": F.xxhash64("b", "a", "place")}
    placed = stored(numbered(hashed).drop("turn").withColumns(in_place), "turns")
    lengths = placed.groupBy("conv_id").agg(F.count("*").alias("n"))
    turns = stored(with_names(placed.join(lengths, "conv_id")), "named-turns")

    beginnings = turns.groupBy("node").agg(
        (F.first("place") + 1).alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("size").alias("size"), F.first("parent").alias("parent")
    )
    beginnings = stored(beginnings, "beginnings")
    children = beginnings.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = beginnings.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaf": F.col("n_children").isNull().cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size"),
    })
    nodes = stored(nodes, "nodes")
    top = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")).first()
    nodes = nodes.join(totals_below(turns, nodes), "node", "left").withColumns({
        "n_leaves": F.col("leaf") + F.coalesce("leaves_below", F.lit(0)), "saved_tokens": F.col("saved") + F.coalesce("saved_below", F.lit(0)),
    })

    # The empty beginning is every conversation's, so it is made from sums.
    empty = name(F.lit(0).cast("long"), F.lit(0).cast("long"))
    everyone = placed.where("place = 0").select("conv_id")
    if conversations is not None:
        without_turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(everyone, "conv_id", "left_anti")
        everyone = everyone.union(without_turns)
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").withColumns({
        "node": empty, "depth": F.lit(0).cast("long"), "parent_conv_id": F.lit(None).cast("long"), "n_children": F.lit(top.n_children),
        "n_leaves": F.lit(top.n_leaves or 1), "saved_tokens": F.lit(top.saved_tokens or 0).cast("long"),
    })
    root = stored(root.select(columns), "root")
    first = (root.first() or [None] * 3)[2]
    parents = beginnings.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 1").join(parents, "parent").select(columns)
    below = below.union(nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long")).select(columns))
    ends = turns.where("place = n - 1").select("conv_id", "node")
    if conversations is not None:
        ends = ends.union(without_turns.select("conv_id", empty))
    return Trie(root.union(below), ends)
