"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airscore.session import run_path

# Where ``saved`` writes inside ``result_only``.
_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def saved(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows to a new folder, by default one of their own, and read them back.

    This cuts the lineage, survives lost executors, and tells the planner the
    true size, so that it broadcasts the table only below its own threshold.
    """
    folder = folder or _scratch.get()
    path = f"{folder}/{uuid.uuid4().hex}" if folder else run_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder for tables that nothing reads once the block ends; it is deleted then."""
    folder = run_path(spark, "scratch")
    yield folder
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def result_only(spark: SparkSession, make: Callable[[], DataFrame], folder: str | None = None) -> DataFrame:
    """Write the rows that ``make`` returns, and delete the tables that it saved on the way."""
    folder = folder or _scratch.get() or run_path(spark, "result")
    with scratch_folder(spark) as scratch:
        outer = _scratch.set(scratch)
        try:
            return saved(make(), folder)
        finally:
            _scratch.reset(outer)
