"""Tables that grow or change between runs, as plain Parquet folders.

- ``RunLog``: rows are written under ``run_id=<id>`` folders and a run counts
  only once its id is appended to a commit log, so a crash between writes
  leaves nothing visible and a rerun cannot add a row twice.
- ``replace_partitions`` and ``upsert``: a partitioned table of which Spark
  replaces the partitions that changed. A stop while it does so may leave
  some of them as they were; both are safe to run again, which mends that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airscore.session import path_exists


class RunLog:
    """Append-only tables whose runs become visible when committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/_commits"

    def new_run(self) -> str:
        return uuid.uuid4().hex

    def write(self, name: str, run_id: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/run_id={run_id}")

    def commit(self, run_id: str, entries: DataFrame) -> None:
        """Append the run's entries (for example loaded file names) to the log."""
        entries.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(self.commits)

    def committed(self, schema: str) -> DataFrame:
        """Entries of committed runs."""
        if not path_exists(self.spark, self.commits):
            return self.spark.createDataFrame([], f"{schema}, run_id string")
        return self.spark.read.parquet(self.commits)

    def read(self, name: str, schema: T.StructType, runs: list[str] | None = None) -> DataFrame:
        """Rows of ``name`` from committed runs only, optionally just the given runs.

        The run id is the partition column, so choosing runs prunes folders.
        """
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path) or not path_exists(self.spark, self.commits):
            return self.spark.createDataFrame([], schema)
        committed = [r["run_id"] for r in
                     self.spark.read.parquet(self.commits).select("run_id").distinct().collect()]
        wanted = committed if runs is None else [r for r in runs if r in set(committed)]
        full = T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())])
        rows = self.spark.read.schema(full).parquet(path)
        return rows.where(F.col("run_id").isin(*wanted) if wanted else F.lit(False)).drop("run_id")


def new_files(rows: DataFrame, log: str) -> tuple[DataFrame, list[str] | None]:
    """The files that ``rows`` are read from, and the names of those not yet in the log.

    None instead of names means that there is no log yet, or that a file in it
    was replaced or removed, so what was made from it must be made afresh.
    """
    spark = rows.sparkSession
    files = rows.select(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_modification_time").alias("modified")).distinct()
    if not path_exists(spark, log):
        return files, None
    known = spark.read.parquet(log)
    if not known.join(files, ["file", "modified"], "left_anti").isEmpty():
        return files, None
    return files, [r["file"] for r in files.join(known, ["file", "modified"], "left_anti").collect()]


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Put ``rows`` in place of the partitions of the table at ``path`` that they belong to.

    The new files are complete before the old ones go, so ``rows`` may be
    computed from the table itself. Rows of a partition come together first,
    so files do not multiply with the tasks.
    """
    (rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(path))


def upsert(updates: DataFrame, path: str, partition: str, keys: list[str]) -> None:
    """Replace the rows of ``updates`` by key in the table at ``path``; other rows stay.

    Only the partitions that ``updates`` touch are read and rewritten; their
    values, a few for each update, pass through the driver. A row must never
    change its partition. Applying the same updates twice gives the same table.
    """
    spark = updates.sparkSession
    touched = [r[0] for r in updates.select(partition).distinct().collect()]
    if not touched:
        return
    if path_exists(spark, path):
        current = spark.read.parquet(path).where(F.col(partition).isin(*touched))
        # Null keys match each other, so a null group is replaced like any other.
        same = F.lit(True)
        for key in [partition, *keys]:
            same = same & F.col(f"c.{key}").eqNullSafe(F.col(f"u.{key}"))
        kept = current.alias("c").join(updates.alias("u"), same, "left_anti")
        updates = kept.unionByName(updates.select(*current.columns))
    replace_partitions(updates, path, partition)
