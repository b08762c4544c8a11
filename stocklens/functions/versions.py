"""Record versions in the fact feeds.

A fact record (a purchase order ``po_id`` or a sales record ``so_id``) may be
delivered several times: identical repeats, and restated versions with a
later ``loaded_at``. The current version of a record is its row with the
greatest ``loaded_at``; rows equal in key and ``loaded_at`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.lineage import checkpointed


def current_versions(df: DataFrame, key: str, loaded_at: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the version with the greatest ``loaded_at``.

    A grouped max over a struct led by ``loaded_at`` keeps partial
    aggregation on the map side, so repeated versions are combined before
    the shuffle and no record's history is ever sorted as a whole.
    """
    others = [c for c in df.columns if c not in (key, loaded_at)]
    latest = df.groupBy(key).agg(F.max(F.struct(loaded_at, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [loaded_at] + others]).select(
        *df.columns
    )



# At most this many keys (measured, not estimated) are matched through a
# broadcast, so stored versions are filtered without being shuffled. Of a batch
# with more rows, only the keys that have several rows by now are matched.
BROADCAST_KEYS = 1_000_000


def changed_versions(stored: DataFrame | None, batch: DataFrame, key: str,
                     loaded_at: str = "loaded_at", broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """The rows of ``batch`` that become current versions, one per ``key``,
    each with the version it takes over from as the struct ``replaced`` (null
    for a new record).

    ``stored`` holds any versions kept so far. An older or equal incoming
    version isn't returned, so a batch that comes twice changes nothing the
    second time. Only the batch's keys are regrouped; of ``stored``, the other
    rows just pass a filter. For large batches the keys alone are shuffled, and
    then the rows of those with several versions. Figures kept per group can be
    updated from the result alone, and appending it to ``stored`` keeps that
    current.
    """
    others = [c for c in batch.columns if c not in (key, loaded_at)]
    version = [loaded_at, *others]
    nothing = F.lit(None).cast(batch.select(F.struct(*version)).schema[0].dataType)
    own_key = F.col(key).eqNullSafe(F.col("_key"))
    single, near = None, F.broadcast
    if batch.count() <= broadcast_keys:
        keys = batch.select(F.col(key).alias("_key")).distinct()
    else:
        keys = checkpointed(_repeated_keys(stored, batch, key))
        if keys.count() <= broadcast_keys:
            single = batch.join(near(keys), own_key, "left_anti").withColumn("replaced", nothing)
            batch = batch.join(near(keys), own_key, "left_semi")
        else:
            near = lambda df: df
    changed = current_versions(batch, key, loaded_at)
    if stored is None:
        changed = changed.withColumn("replaced", nothing)
    else:
        known = stored.select(*batch.columns).join(near(keys), own_key, "left_semi")
        replaced = known.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*version)).alias("replaced"))
        changed = changed.join(near(replaced), own_key, "left").where(F.col("replaced").isNull() | (F.struct(*version) > F.col("replaced")))
        changed = changed.select(*batch.columns, "replaced")
    return changed if single is None else single.unionByName(changed)


def _repeated_keys(stored: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """The keys in ``batch`` of which it and ``stored`` hold several rows."""
    rows = batch.select(F.col(key).alias("_key"), F.lit(1).alias("new"))
    if stored is not None:
        rows = rows.unionByName(stored.select(F.col(key).alias("_key"), F.lit(None).cast("int").alias("new")))
    return rows.groupBy("_key").agg(F.count("*").alias("rows"), F.count("new").alias("new")).where("rows > 1 and new > 0").select("_key")


def replaced_versions(changed: DataFrame, key: str) -> DataFrame:
    """The versions that ``changed_versions`` replaced, as rows of their own."""
    return changed.where("replaced is not null").select(key, "replaced.*")


# DuckDB statements over the raw tables stating the current versions.
SALES_ORDERS_CURRENT_SQL = """SELECT DISTINCT * FROM sales_orders
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY so_id)"""

PURCHASE_ORDERS_CURRENT_SQL = """SELECT DISTINCT * FROM purchase_orders
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY po_id)"""
