"""Mixing sources to target weights that change over the training run.

Every source has a schedule of weights, from the start of training to its end.
The area under a schedule is the source's share of all words that training
takes; the area up to some time says how much of the source has been taken by
then. A source's documents are laid out in a random but fixed order, and each
goes to the time at which the source's demand reaches it. Sorting all
documents by that time gives the order in which to train on them.

All of it is DataFrame functions.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.corpus import packed, row_hash, same_row, stored, unpacked

#: Parts into which the documents of a source are cut, so that no task gets all of a large one.
PARTS = 4096
#: Digits after the point to which shares of weight are summed.
DIGITS = 9


def word_count(text: str) -> Column:
    """The number of words between ASCII white space; null has none.

    Each space becomes a pair of signs that the text no longer holds, so that
    neighbours can be joined up and what is left be counted; splitting texts
    takes several times as long.
    """
    spaced = reduce(lambda t, sign: F.replace(t, F.lit(sign), F.lit(" ")), "\t\n\x0b\x0c\r", F.coalesce(F.col(text).cast("string"), F.lit("")))
    pairs = F.replace(F.concat(F.lit(" "), spaced, F.lit(" ")), F.lit(" "), F.lit("\t\n"))
    gaps = F.replace(pairs, F.lit("\n\t"), F.lit(""))
    words = F.replace(gaps, F.lit("\t\n"), F.lit(""))
    return F.expr("0L") + F.shiftright(F.octet_length(gaps) - F.octet_length(words), 1) - 1


def demand(sources: DataFrame, share: float, limit: int) -> DataFrame:
    """``sources`` (size, weight) with ``target``: the words to take of each.

    All targets make up ``share`` of all words, in proportion to the weights,
    but none is over ``limit`` times the source's size. What a source can't
    give is shared out among the others until none is above its limit.
    """
    exact = F.sum(F.col("weight").cast(f"decimal(38,{DIGITS})"))
    total = sources.agg(F.sum("size")).first()[0] or 0
    most, per_weight, full = F.col("size") * limit, 0.0, None
    while True:
        above = F.col("weight") * per_weight > most
        at_limit = sources.where(above).agg(F.count("*"), F.sum("size")).first()
        weight = sources.where(~above).agg(exact).first()[0]
        if at_limit[0] == full or not weight:
            break
        full = at_limit[0]
        per_weight = float((Fraction(share) * total - limit * (at_limit[1] or 0)) / Fraction(weight))
    if not weight:
        return sources.withColumn("target", F.when(F.col("weight") > 0, most).otherwise(0).cast("double"))
    return sources.withColumn("target", F.least(F.col("weight") * per_weight, most.cast("double")))


def area(weights: Column) -> Column:
    """The area under weights at equal distances from time 0 to 1."""
    inner = F.reduce(weights, F.lit(0.0), lambda total, w: total + w)
    ends = (F.element_at(weights, 1) + F.element_at(weights, -1)) / 2
    return F.when(F.size(weights) > 1, (inner - ends) / (F.size(weights) - 1)).otherwise(F.element_at(weights, 1))


def time_of(done: Column, weights: Column) -> Column:
    """The time from 0 to 1 at which the share ``done`` of the area under
    ``weights`` is reached."""
    steps = F.size(weights) - 1
    # Between two weights the area grows as a parabola. First the step is found, then its place there.
    start = F.struct(F.lit(0).alias("step"), (done * area(weights) * steps).alias("left"), F.lit(False).alias("found"))

    def further(at: Column, i: Column) -> Column:
        step_area = (F.get(weights, i) + F.get(weights, i + 1)) / 2
        stay = at["found"] | (at["left"] <= step_area) | (i == steps - 1)
        return F.when(stay, F.struct(at["step"].alias("step"), at["left"].alias("left"), F.lit(True).alias("found"))).otherwise(
            F.struct((i + 1).alias("step"), (at["left"] - step_area).alias("left"), F.lit(False).alias("found"))
        )

    def place(at: Column) -> Column:
        first, last = F.get(weights, at["step"]), F.get(weights, at["step"] + 1)
        root = first + F.sqrt(F.greatest(first * first + 2 * (last - first) * at["left"], F.lit(0.0)))
        return (at["step"] + F.when(root > 0, F.least(2 * at["left"] / root, F.lit(1.0))).otherwise(0.0)) / steps

    return F.when(steps > 0, F.reduce(F.sequence(F.lit(0), steps - 1), start, further, place)).otherwise(done)


def mix_sources(documents: DataFrame, schedule: DataFrame, share: float = 1.0, limit: int = 2) -> DataFrame:
    """Which words of ``documents`` (doc_id, text, source) to train on, and when.

    ``schedule`` has one row for each source (null is one, too): ``source`` and
    ``weights``, an array of doubles of 0 or more at equal distances from the start of
    training to its end, between which weights change evenly. Sources without
    a schedule are not taken. ``share`` is the number of words to take, as a
    share of all words. A document is taken at most ``limit`` times.

    Returns one row per document, in the order of training: doc_id, row (a hash
    that tells rows of one id apart), source, size (its words), source_size,
    target (the words to take of its source), taken (words taken of it,
    repeats counted) and ``times``, when in training it comes, from 0 to 1,
    once for each time it is taken. The last document that a source's target
    reaches is taken in part, so that a source's words add up to its target.
    Documents that are not taken come last, with no times; those without words
    are among them. The order within a source depends on ids and texts alone.
    """
    key = F.xxhash64("doc_id", "row")
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null is a source of its own
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row"), F.col("source").cast("string").alias("source"), word_count("text").alias("size")
    )
    rows = stored(rows.withColumns({"name": name, "key": key, "part": F.pmod(key, F.lit(PARTS))}), "mix-documents")

    parts = stored(rows.groupBy("name", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    wanted = schedule.select(name.alias("name"), F.col("weights").cast("array<double>").alias("weights"))
    sizes = parts.groupBy("name").agg(F.sum("part_size").alias("size")).join(wanted, "name", "left")
    sources = stored(sizes.withColumn("weight", F.coalesce(area(F.col("weights")), F.lit(0.0))), "mix-sources")
    targets = demand(sources, share, limit).select("name", "weights", F.col("size").alias("source_size"), "target")

    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("name", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before")).join(targets, "name")
    before = Window.partitionBy("name", "part").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(offsets, ["name", "part"]).withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(before), F.lit(0)))

    # A source is laid out as often as a document may be taken; its target covers the first part of that.
    aim = F.round("target").cast("long")
    rounds = F.transform(F.sequence(F.lit(0), F.lit(limit - 1)), lambda r: F.struct(
        (F.col("start") + r * F.col("source_size")).alias("at"),
        F.greatest(F.least(F.col("aim") - F.col("start") - r * F.col("source_size"), F.col("size")), F.lit(0)).alias("words"),
    ))
    taken = placed.withColumn("aim", aim).withColumn("rounds", F.filter(rounds, lambda r: r["words"] > 0))
    times = F.transform("rounds", lambda r: time_of((r["at"] + r["words"] / 2) / F.col("aim"), F.col("weights")))
    mixed = taken.select(
        "doc_id", "row", "source", "size", "source_size", "target",
        F.reduce("rounds", F.expr("0L"), lambda total, r: total + r["words"]).alias("taken"), times.alias("times"),
    )
    # Stored, since a sort over ranges reads its input twice.
    return stored(mixed, "mix").orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id", "row")


def in_training_order(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` as often and in the order in which ``mix``, made of them by
    ``mix_sources``, takes them, with ``time`` in place of any such column.

    A document taken in part is there as a whole. Equal rows come as often as
    in ``documents``, each at its own times.
    """
    number = Window.partitionBy("doc_id", "row").orderBy(F.lit(0))
    wide = packed(documents).select("all", F.col("all.doc_id").cast("long").alias("doc_id"), row_hash("all.doc_id", "all.text").alias("row"))
    wide, mix = wide.withColumn("copy", F.row_number().over(number)), mix.withColumn("copy", F.row_number().over(number))
    ordered = wide.join(mix, same_row(wide, mix) & (wide["copy"] == mix["copy"])).select("all", F.explode("times").alias("time"))
    return unpacked(stored(ordered, "mixed-documents").orderBy("time"), documents, {"time": F.col("time")})
