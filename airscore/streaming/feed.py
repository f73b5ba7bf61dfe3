"""Continuous ingest of delivered CSV files as their lines land.

Each micro-batch runs the batch ingest on the files it carries: files
already recorded in the feed store are skipped, good rows and quarantined
lines are written under a run id derived from the batch id, and the run
commits by recording its files. A replayed batch rewrites the same run
folders, and a file that arrives again is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airscore.plans.feeds import feed_rows, ingest_new_files
from airscore.schema import FEED_LINES_SCHEMA
from airscore.sources.store import RunLog


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class _BatchRunLog(RunLog):
    """A run log whose run id is fixed by the micro-batch id."""

    def __init__(self, base: RunLog, run_id: str):
        super().__init__(base.spark, base.root)
        self._run_id = run_id

    def new_run(self) -> str:
        return self._run_id


def feed_ingest_stream(spark: SparkSession, source: str, store: RunLog, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the delivered files under ``source`` until none is left; return the loaded rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_new_files(_BatchRunLog(store, f"batch-{batch_id:08d}"), batch)

    query = (feed_stream(spark, source, max_files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(handle)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return feed_rows(store)
