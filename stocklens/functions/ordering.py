"""Global row numbers and running sums without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves the whole input into
one task. :func:`global_positions` keeps the work spread out instead:

1. A bounded sample of sort keys fixes bucket boundaries as literals. A
   row's bucket is a pure function of its own keys, so two evaluations of
   the frame agree. Boundaries only affect balance, never results.
2. Each bucket's row count and value sum form a small table (one row per
   bucket) that is turned into offsets and broadcast.
3. A window partitioned by bucket adds the local row number and running sum
   to the offsets.

The sort keys should be unique (end them with the table's key) so that the
order, and hence every running figure, is fully determined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At most this many rows share one bucket before the input is split.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Sampled keys per bucket boundary; more gives better balance.
_SAMPLES_PER_BUCKET = 20
# Upper bound on the number of buckets; it bounds the broadcast offsets and
# the size of the bucket expression (one comparison per boundary).
MAX_BUCKETS = 512


@dataclass(frozen=True)
class SortKey:
    """One sort column: ascending or descending, nulls first or last."""

    name: str
    ascending: bool = True
    nulls_first: bool = False

    def column(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()


def _at_or_after(keys: list[SortKey], bound: tuple) -> Column:
    """True when a row sorts at or after the literal key tuple ``bound``."""
    result = F.lit(True)
    # Build from the last key backwards: ge_i = gt_i or (eq_i and ge_{i+1}).
    for key, value in reversed(list(zip(keys, bound))):
        c = F.col(key.name)
        if value is None:
            # Null bound: a null row ties; a non-null row is after it only
            # when nulls sort first.
            gt = c.isNotNull() if key.nulls_first else F.lit(False)
            eq = c.isNull()
        else:
            lit = F.lit(value)
            after = (c > lit) if key.ascending else (c < lit)
            if key.nulls_first:
                gt = c.isNotNull() & after
            else:
                gt = c.isNull() | after
            eq = c.isNotNull() & (c == lit)
        result = gt | (eq & result)
    return result


def _boundaries(df: DataFrame, keys: list[SortKey], rows: int, rows_per_bucket: int) -> list[tuple]:
    buckets = min(MAX_BUCKETS, max(1, math.ceil(rows / rows_per_bucket)))
    if buckets == 1:
        return []
    wanted = buckets * _SAMPLES_PER_BUCKET
    fraction = min(1.0, wanted / rows)
    names = [k.name for k in keys]
    sample = (
        df.select(*names)
        .sample(withReplacement=False, fraction=fraction, seed=17)
        .orderBy(*[k.column() for k in keys])
        .limit(wanted * 2)
        .collect()
    )
    if not sample:
        return []
    step = len(sample) / buckets
    picks = sorted({int(i * step) for i in range(1, buckets)})
    return [tuple(sample[i]) for i in picks if i < len(sample)]


def global_positions(
    df: DataFrame,
    keys: list[SortKey],
    value: str | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``_pos`` (1-based row number in the total order of ``keys``),
    ``_rows`` (row count), and, with ``value``, ``_running`` (sum of non-null
    values of this row and all before it; null while there is none) and
    ``_total`` (sum of all non-null values).
    """
    rows = df.count()
    bounds = _boundaries(df, keys, rows, rows_per_bucket) if rows else []
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(_at_or_after(keys, b), 1).otherwise(0)
    tagged = df.withColumn("_bucket", bucket.cast("int"))

    aggs = [F.count(F.lit(1)).alias("_b_rows")]
    if value is not None:
        aggs.append(F.sum(value).alias("_b_sum"))
    stats = tagged.groupBy("_bucket").agg(*aggs)
    # One row per bucket: a tiny table, so an unpartitioned window is fine.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = stats.select(
        "_bucket",
        F.coalesce(F.sum("_b_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.sum("_b_rows").over(everything).alias("_rows"),
        *(
            [
                F.sum("_b_sum").over(before).alias("_sum_offset"),
                F.sum("_b_sum").over(everything).alias("_total"),
            ]
            if value is not None
            else []
        ),
    )
    joined = tagged.join(F.broadcast(offsets), "_bucket")
    w = Window.partitionBy("_bucket").orderBy(*[k.column() for k in keys])
    out = joined.withColumn("_pos", F.row_number().over(w) + F.col("_row_offset"))
    if value is not None:
        local = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(
            "_running",
            F.when(
                local.isNull() & F.col("_sum_offset").isNull(), F.lit(None)
            ).otherwise(F.coalesce(local, F.lit(0)) + F.coalesce(F.col("_sum_offset"), F.lit(0))),
        ).drop("_sum_offset")
    return out.drop("_bucket", "_row_offset")


def ntile_of(pos: Column, rows: Column, n: int) -> Column:
    """The bucket (1..n) of 1-based position ``pos`` among ``rows`` rows,
    as NTILE(n) assigns it: sizes differ by at most one, earlier buckets
    larger."""
    q = F.call_function("div", rows, F.lit(n))
    r = rows % n
    big = r * (q + 1)
    first = F.call_function("div", pos - 1, q + 1) + 1
    rest = r + F.call_function("div", pos - 1 - big, F.greatest(q, F.lit(1))) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("int")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


#: Ids in one piece of a group, besides its day or week.
ID_RANGE = 1_000_000


def _id_range(df: DataFrame, key: SortKey) -> tuple[Column, SortKey]:
    """A column that cuts rows into ranges of ``key``, if that is a number, and
    how the ranges sort. One product or supplier can hold a large share of a
    day's rows, too many for one task."""
    whole = df.schema[key.name].dataType.typeName() in ("long", "integer", "short", "byte")
    column = F.floor(F.col(key.name) / ID_RANGE) if whole else F.lit(0)
    return column, replace(key, name="_range")


def positions_within(
    df: DataFrame,
    part: list[str],
    chunk: SortKey,
    order: list[SortKey],
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Row number ``_pos`` within ``part``, ordered by ``chunk`` then
    ``order``, and for each ``running`` entry the inclusive running sum of
    that integer expression.

    A group of ``part`` may be very large (one product can hold a large share
    of all rows), so rows are numbered within each (part, chunk) piece and
    shifted by the totals of the earlier pieces, which come from a small
    per-piece table.
    """
    running = running or {}
    tagged = df
    for name, expr in running.items():
        tagged = tagged.withColumn(f"_v_{name}", expr.cast("bigint"))
    range_of, range_key = _id_range(df, order[0])
    tagged = tagged.withColumn("_range", range_of)
    keys = part + [chunk.name, "_range"]
    per_chunk = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_c_rows"),
        *[F.sum(f"_v_{n}").alias(f"_c_{n}") for n in running],
    )
    earlier = (
        Window.partitionBy(*part).orderBy(chunk.column(), range_key.column())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_chunk.select(
        *keys,
        F.coalesce(F.sum("_c_rows").over(earlier), F.lit(0)).alias("_o_rows"),
        *[F.coalesce(F.sum(f"_c_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in running],
    )
    joined = null_safe_join(tagged, offsets, keys)
    w = Window.partitionBy(*keys).orderBy(*[k.column() for k in order])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("_pos", F.row_number().over(w) + F.col("_o_rows"))
    for n in running:
        out = out.withColumn(n, F.coalesce(F.sum(f"_v_{n}").over(upto), F.lit(0)) + F.col(f"_o_{n}"))
    return out.drop("_range", "_o_rows", *[f"_o_{n}" for n in running], *[f"_v_{n}" for n in running])


def previous_value(
    df: DataFrame,
    part: list[str],
    chunk: SortKey,
    order: list[SortKey],
    value: str,
    out: str = "_previous",
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row within
    ``part``, ordered by ``chunk`` then ``order`` (null for the first row).

    Rows are compared within each (part, chunk) piece; the first row of a
    piece takes the last value of the previous non-empty piece, read from a
    small per-piece table. This keeps a very large group from landing in one
    task.
    """
    range_of, range_key = _id_range(df, order[0])
    df = df.withColumn("_range", range_of)
    keys = part + [chunk.name, "_range"]
    order_struct = F.struct(*[F.col(k.name) for k in order])
    # The last row of a piece is the greatest in ``order``; the helper
    # assumes ``order`` is ascending, which is how callers use it.
    per_chunk = df.groupBy(*keys).agg(F.max_by(F.col(value), order_struct).alias("_last"))
    w_chunk = Window.partitionBy(*part).orderBy(chunk.column(), range_key.column())
    carried = per_chunk.select(*keys, F.lag("_last").over(w_chunk).alias("_carried"))
    joined = null_safe_join(df, carried, keys)
    w = Window.partitionBy(*keys).orderBy(*[k.column() for k in order])
    return joined.withColumn(
        out,
        F.when(F.row_number().over(w) == 1, F.col("_carried")).otherwise(F.lag(value).over(w)),
    ).drop("_carried", "_range")
