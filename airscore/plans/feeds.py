"""Feed jobs: header normalisation, incremental ingest, and the upsert into current readings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airscore.operators import feed
from airscore.schema import MEASURES
from airscore.session import path_exists, work_path
from airscore.sources.store import RunLog, new_files, replace_partitions
from airscore.sources.tables import read_feed_lines, read_readings

# Revision of the parsing rules; a change starts a fresh feed store.
PARSER_REVISION = 5

FEED_ROW_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("city", T.StringType()), T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.DateType()), T.StructField("grade", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])

LOADED_SCHEMA = "file_name string, lines bigint, mark bigint"
HEADER_SCHEMA = T.StructType(QUARANTINE_SCHEMA.fields[:3])


def feed_store(spark: SparkSession, source: str) -> RunLog:
    """The run log holding the typed rows, quarantine and loaded files of one feed source."""
    key = hashlib.md5(f"{source}|{PARSER_REVISION}".encode()).hexdigest()[:12]
    return RunLog(spark, work_path(spark, "feeds", key))


def ingest_new_files(store: RunLog, feed_lines: DataFrame) -> str | None:
    """Load the lines not yet loaded, whole files or pieces of them, in any order.

    A delivery whose line numbers were recorded before is skipped. Of other
    files, only lines not yet loaded are parsed, with the header that an
    earlier piece may have brought; lines set aside for want of a header are
    tried again. Returns the run id, or None when there was nothing new.
    Restarting after a stop repeats only runs that never committed.
    """
    # Lines that come twice would cancel out in the mark.
    pieces = feed_lines.select("file_name", "line_no").distinct().groupBy("file_name").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no")).alias("mark"))
    loaded = store.committed(LOADED_SCHEMA).select("file_name", "lines", "mark")
    pieces = pieces.join(loaded, ["file_name", "lines", "mark"], "left_anti").persist()
    try:
        if pieces.isEmpty():
            return None
        files = pieces.select("file_name")

        def earlier(name: str, schema: T.StructType) -> DataFrame:
            return store.read(name, schema).join(files, "file_name", "left_semi")

        aside = earlier("quarantine", QUARANTINE_SCHEMA)
        waiting = F.col("reason") == feed.NO_HEADER
        done = earlier("rows", FEED_ROW_SCHEMA).select("file_name", "line_no").union(
            aside.where(~waiting).select("file_name", "line_no"))
        lines = (feed_lines.select("file_name", "line_no", "line").join(files, "file_name", "left_semi")
                 .unionByName(aside.where(waiting).drop("reason"))
                 .unionByName(earlier("headers", HEADER_SCHEMA))
                 .join(done, ["file_name", "line_no"], "left_anti"))
        run_id = store.new_run()
        parsed = feed.parse_feed(lines).persist()
        try:
            store.write("rows", run_id, feed.good_feed_rows(parsed))
            store.write("quarantine", run_id, feed.bad_feed_lines(parsed))
            store.write("headers", run_id, feed_lines.where("line_no = 1").select("file_name", "line_no", "line")
                        .join(files, "file_name", "left_semi"))
            store.commit(run_id, pieces)
        finally:
            parsed.unpersist()
        return run_id
    finally:
        pieces.unpersist()


def feed_rows(store: RunLog) -> DataFrame:
    return store.read("rows", FEED_ROW_SCHEMA)


def quarantined_lines(store: RunLog) -> DataFrame:
    """Bad lines; those without a header count until their file's header arrives."""
    headers = store.read("headers", HEADER_SCHEMA).select("file_name").distinct().withColumn("known", F.lit(True))
    found = store.read("quarantine", QUARANTINE_SCHEMA).join(headers, "file_name", "left")
    return (found.where((F.col("reason") != feed.NO_HEADER) | F.col("known").isNull())
            .drop("known").dropDuplicates(["file_name", "line_no"]))


def normalised_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file's header mapped to the project's column names."""
    return feed.feed_headers(read_feed_lines(spark, tables_dir))


def delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivered file would add to or change in the landed readings."""
    return feed.delivery_report(read_feed_lines(spark, tables_dir), read_readings(spark, tables_dir))


def ingested_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest newly delivered files of a table folder and return every loaded row."""
    store = feed_store(spark, f"{tables_dir.rstrip('/')}/feed_lines")
    ingest_new_files(store, read_feed_lines(spark, tables_dir))
    return feed_rows(store)


def current_table(spark: SparkSession, tables_dir: str) -> str:
    """Where the current readings of a table folder are kept, partitioned by observation month."""
    key = hashlib.md5(f"{tables_dir}|current|{PARSER_REVISION}".encode()).hexdigest()[:12]
    return work_path(spark, "current", key)


def upsert_current(table: str, store: RunLog, readings: DataFrame) -> None:
    """Bring the current-readings table up to date with new landed files and feed runs.

    Only the months that new rows touch are rewritten. The table is built
    afresh when it does not exist, or when a landed file that it holds was
    replaced or removed. What was merged is recorded once the table is
    written; a stop in between merges it again, which picks the same winners.
    """
    spark = store.spark
    runs_log, files_log = f"{table}-merged-runs", f"{table}-merged-files"
    committed = store.committed("file_name string").select("run_id").distinct()
    files, fresh = new_files(readings, files_log)
    if fresh is None:
        runs = [r["run_id"] for r in committed.collect()]
        merged = feed.merged_versions(readings, store.read("rows", FEED_ROW_SCHEMA, runs=runs))
        (merged.hint("rebalance", feed.PERIOD).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(feed.PERIOD).parquet(table))
        files.write.mode("overwrite").parquet(files_log)
    else:
        merged = (spark.read.parquet(runs_log) if path_exists(spark, runs_log)
                  else spark.createDataFrame([], "run_id string"))
        runs = [r["run_id"] for r in committed.join(merged, "run_id", "left_anti").collect()]
        if not runs and not fresh:
            return
        landed = readings.where(F.col("_metadata.file_path").isin(*fresh) if fresh else F.lit(False))
        keyed = feed.landed_versions(landed).unionByName(
            feed.feed_versions(store.read("rows", FEED_ROW_SCHEMA, runs=runs)))
        periods = [r[0] for r in keyed.select(feed.PERIOD).distinct().collect()]
        if periods:
            current = spark.read.parquet(table).where(F.col(feed.PERIOD).isin(*periods))
            replace_partitions(feed.newest_versions(current.unionByName(keyed.select(*current.columns))),
                               table, feed.PERIOD)
        if fresh:
            files.where(F.col("file").isin(*fresh)).write.mode("append").parquet(files_log)
    if runs:
        spark.createDataFrame([(r,) for r in runs], "run_id string").write.mode("append").parquet(runs_log)


def refresh_current(spark: SparkSession, tables_dir: str) -> str:
    """Take in new feed files and landed readings; returns the path of the current-readings table."""
    store = feed_store(spark, f"{tables_dir.rstrip('/')}/feed_lines")
    ingest_new_files(store, read_feed_lines(spark, tables_dir))
    table = current_table(spark, tables_dir)
    upsert_current(table, store, read_readings(spark, tables_dir))
    return table


def merged_current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed, upsert it into the current readings table, and return the table."""
    return spark.read.parquet(refresh_current(spark, tables_dir)).select(*feed.MERGED_COLUMNS)
