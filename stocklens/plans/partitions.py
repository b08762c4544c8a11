"""Tables of which a change rewrites only the partitions that it touches.

Every change writes the new content of its partitions into a folder of its
own, and then one line for each of them into a log. The log says for every
partition which change wrote it last, so readers see either all of a change or
nothing, and a change that was cut short can simply be applied again. Several
tables can share a log and change together. Folders that the log no longer
points to are left for the storage's own retention rules.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def among(column: str, days: list[date | None]) -> Column:
    """Whether ``column`` holds one of ``days``, null being a day like any other."""
    listed = F.col(column).isin([day for day in days if day is not None])
    return listed | F.col(column).isNull() if None in days else listed


class PartitionedStore:
    """Tables under ``root``, partitioned by the date column ``by`` (null is a
    partition like any other)."""

    def __init__(self, spark: SparkSession, root: str, by: str):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by

    def partitions(self) -> dict[date | None, int]:
        """The change that wrote each partition last; 0 stands for an emptied
        one. There is one entry for each date, however many rows there are."""
        log = self._log()
        if log is None:
            return {}
        last = log.groupBy("part").agg(F.max(F.struct("change", "rows")).alias("last")).select("part", "last.*").collect()
        return {r.part: r.change if r.rows else 0 for r in last}

    def read(self, table: str, only: list[date | None] | None = None) -> DataFrame | None:
        """The current rows of ``table``, or of some of its partitions; None
        if there are none."""
        wanted = {part: change for part, change in self.partitions().items() if change and (only is None or part in only)}
        if not wanted:
            return None
        current = F.lit(False)
        for change in sorted(set(wanted.values())):
            current = current | ((F.col("change") == change) & among(self.by, [part for part, own in wanted.items() if own == change]))
        folders = [f"{self.root}/{table}/change={change}" for change in sorted(set(wanted.values()))]
        found = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*folders)
        return found.withColumn(self.by, F.col(self.by).cast("date")).where(current).drop("change")

    def replace(self, tables: dict[str, DataFrame], parts: list[date | None]) -> None:
        """Make ``tables`` the whole content of ``parts``; a part without rows
        in the first table is emptied. All tables change at once."""
        change = self.last_change() + 1
        for table, rows in tables.items():
            rows.write.mode("overwrite").partitionBy(self.by).parquet(f"{self.root}/{table}/change={change}")
        first = self.spark.read.schema(next(iter(tables.values())).schema).parquet(f"{self.root}/{next(iter(tables))}/change={change}")
        touched = self.spark.createDataFrame([(p,) for p in parts], "part date")
        counts = first.groupBy(F.col(self.by).cast("date").alias("day")).agg(F.count("*").alias("n"))
        log = touched.join(counts, F.col("part").eqNullSafe(F.col("day")), "left").select("part", F.lit(change).alias("change"), F.coalesce("n", F.lit(0)).alias("rows"))
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def last_change(self) -> int:
        """The number of the last complete change; 0 if there is none."""
        log = self._log()
        return 0 if log is None else log.agg(F.max("change")).first()[0]

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
