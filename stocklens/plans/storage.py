"""Where jobs write, and writing tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach what they write and a
lost executor does not lose it. Each run takes a new sub-folder unless the
job is meant to replace a fixed location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path.rstrip("/")


def fixed_dir(spark: SparkSession, job: str) -> str:
    """A location that reruns of ``job`` replace."""
    return f"{shared_dir(spark)}/stocklens/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh location for one run of ``job``."""
    return f"{shared_dir(spark)}/stocklens/{job}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back, which
    also cuts the lineage behind it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
