"""Cutting long lineages with a reliable checkpoint.

Iterative jobs would otherwise recompute their whole input every round. A
reliable checkpoint writes the frame to the shared checkpoint folder, so a
lost executor does not force a recomputation from the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the folder named by ``spark.checkpoint.dir``."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
