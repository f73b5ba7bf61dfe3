"""Streaming jobs over landed readings as they arrive.

The source is a folder of Parquet files with the landed-readings schema,
in any order. Arrivals are first staged with repeated deliveries dropped;
copies share their ``loaded_at``, so only rows of the same load times are
searched for them, and no reading is ever too late. Aggregates live in Spark's
state store under the checkpoint; every micro-batch's changed rows are
upserted into a partitioned table by key, which makes a replayed batch
harmless. Results do not depend on how the arrivals are batched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airscore.functions.dates import day_start_utc, parse_obs_date
from airscore.functions.numeric import nan_to_null
from airscore.schema import READINGS_SCHEMA
from airscore.session import path_exists
from airscore.sources.store import replace_partitions, upsert

LATE_AFTER_DAYS = 8
KEY_BUCKETS = 16
EPISODE = ["start_date", "end_date", "days", "peak_aqi", "mean_aqi"]


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed readings from the files under ``source``."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt to the session's shuffle partitions by their place in the input.

    A file may hold millions of readings, too many for one task to sort. Unlike
    dealing by key, this also keeps tasks equal when one reading has many copies.
    """
    return rows.withColumn("place", F.monotonically_increasing_id()).repartition("place").drop("place")


def stage_distinct(spark: SparkSession, source: str, staging: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> str:
    """Copy arriving readings to ``staging``, each reading id once, whenever its copies arrive.

    Copies within a micro-batch, spread over the tasks first, collapse in an
    aggregation with a map-side combine, so a reading delivered a great many times stays cheap. Copies of
    staged readings are found among the rows with load times of this batch,
    which Parquet statistics narrow to few files. Each batch writes its own
    folder; one that is complete is left alone, so a replay adds nothing.
    Returns the pattern to stream from.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"b{batch_id:010d}"
        if path_exists(spark, f"{staging}/{folder}/_SUCCESS"):
            return
        fresh = spread(batch).dropDuplicates(["reading_id"]).persist()
        try:
            span = fresh.agg(F.min("loaded_at").alias("low"), F.max("loaded_at").alias("high")).first()
            kept = fresh
            if path_exists(spark, staging):
                known = (spark.read.schema(READINGS_SCHEMA).parquet(f"{staging}/*")
                         .where(~F.col("_metadata.file_path").contains(f"/{folder}/"))
                         .where(F.col("loaded_at").between(span["low"], span["high"]) | F.col("loaded_at").isNull()))
                kept = fresh.join(known.select("reading_id"), "reading_id", "left_anti")
            kept.select(*batch.columns).write.mode("overwrite").parquet(f"{staging}/{folder}")
        finally:
            fresh.unpersist()

    _run(readings_stream(spark, source, max_files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(handle))
    return f"{staging}/*"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its result table."""
    checkpoint: str
    table: str


def _bucket(*cols: str):
    return F.pmod(F.hash(*[F.col(c) for c in cols]), F.lit(KEY_BUCKETS)).cast("int")


def _upsert_into(table: str, partition: str, keys: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the changed rows several times; reading the batch itself would run the stream's plan again.
        changed = f"{table}-changed"
        batch.write.mode("overwrite").parquet(changed)
        upsert(batch.sparkSession.read.schema(batch.schema).parquet(changed), table, partition, keys)
    return handle


def _run(query_builder) -> None:
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()


def city_kpi_stream(spark: SparkSession, source: str, paths: StreamPaths,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-city counts and AQI and PM2.5 means current; returns the table.

    Counts are of distinct reading ids; means skip null and NaN.
    """
    staged = stage_distinct(spark, source, paths.table + "-staged", paths.checkpoint + "-staged",
                            max_files_per_trigger)
    rows = readings_stream(spark, staged)
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(nan_to_null("aqi")).alias("aqi_mean"),
        F.avg(nan_to_null("pm25")).alias("pm25_mean"),
        F.max("loaded_at").alias("last_loaded_at"))
    out = agg.withColumn("bucket", _bucket("city"))
    _run(out.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
            .foreachBatch(_upsert_into(paths.table, "bucket", ["city"])))
    return _read_or_empty(spark, paths.table, "city string, readings bigint, aqi_mean double, "
                          "pm25_mean double, last_loaded_at timestamp")


def late_grade_count_stream(spark: SparkSession, source: str, paths: StreamPaths, late_path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily grade counts per city from on-time readings; late readings go to a side table.

    A reading is late when it lands more than a week after its day (after
    00:00 UTC of day + 8). Late rows are appended to ``late_path`` by a file
    sink, which records its commits so a restart writes nothing twice.
    """
    def typed(stream: DataFrame) -> DataFrame:
        day = parse_obs_date("obs_date")
        return (stream.withColumn("day", day).where(F.col("day").isNotNull())
                .withColumn("is_late", F.col("loaded_at") >
                            day_start_utc(F.date_add(F.col("day"), LATE_AFTER_DAYS))))

    staged = stage_distinct(spark, source, paths.table + "-staged", paths.checkpoint + "-staged",
                            max_files_per_trigger)
    on_time = typed(readings_stream(spark, staged)).where(~F.col("is_late"))
    counts = (on_time.groupBy("city", F.col("day").alias("obs_date"), "grade")
                     .agg(F.count(F.lit(1)).alias("readings"))
                     .withColumn("month", F.year("obs_date") * 100 + F.month("obs_date")))
    _run(counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
               .foreachBatch(_upsert_into(paths.table, "month", ["city", "obs_date", "grade"])))
    late = typed(readings_stream(spark, staged)).where(F.col("is_late"))
    _run(late.drop("day", "is_late").writeStream.format("parquet")
             .option("checkpointLocation", paths.checkpoint + "-late").option("path", late_path))
    return _read_or_empty(spark, paths.table, "city string, obs_date date, grade string, readings bigint")


def latest_station_stream(spark: SparkSession, source: str, paths: StreamPaths,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each station's most recent valid reading: greatest day, then loaded_at, then id."""
    rows = (readings_stream(spark, source, max_files_per_trigger)
            .withColumn("day", parse_obs_date("obs_date")).where(F.col("day").isNotNull()))
    best = F.max(F.struct(F.col("day").alias("obs_date"), "loaded_at", "reading_id", "city",
                          "aqi")).alias("b")
    latest = (rows.groupBy("station").agg(best)
                  .select("station", "b.city", "b.obs_date", "b.reading_id", "b.aqi",
                          "b.loaded_at")
                  .withColumn("bucket", _bucket("station")))
    _run(latest.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
               .foreachBatch(_upsert_into(paths.table, "bucket", ["station"])))
    return _read_or_empty(spark, paths.table, "station string, city string, obs_date date, reading_id bigint, "
                          "aqi double, loaded_at timestamp")


def pollution_episode_stream(spark: SparkSession, source: str, paths: StreamPaths, late_path: str,
                             limit: float = 200.0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each station's runs of two or more days with AQI above ``limit`` current; returns the episodes.

    Only readings that land within a week of their day count, each day in its
    newest version; late ones go to ``late_path``. Every micro-batch merges its
    newest versions into a table of days, by month, and works out the episodes of
    the stations it names afresh, since a correction may join or split them. One
    row with a station's episodes replaces the one before. All of this gives the
    same result when a batch is repeated, so a restart neither loses nor doubles one.
    """
    days, newest = f"{paths.table}-days", F.max(F.struct("loaded_at", "reading_id", "aqi")).alias("newest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = parse_obs_date("obs_date")
        typed = batch.withColumn("day", day).where("day is not null").withColumn(
            "late", F.col("loaded_at") > day_start_utc(F.date_add("day", LATE_AFTER_DAYS)))
        typed.where("late").drop("day", "late").write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}")
        arrived = f"{paths.table}-arrived"
        typed.where("not late").groupBy("station", "day").agg(newest).write.mode("overwrite").parquet(arrived)
        fresh = spark.read.parquet(arrived).withColumn("month", F.year("day") * 100 + F.month("day"))
        months = [r[0] for r in fresh.select("month").distinct().collect()]
        if not months:
            return
        merged = fresh
        if path_exists(spark, days):
            merged = spark.read.parquet(days).where(F.col("month").isin(*months)).unionByName(fresh).groupBy(
                "month", "station", "day").agg(F.max("newest").alias("newest"))
        replace_partitions(merged, days, "month")
        bad = F.col("newest.aqi") > F.when(F.isnan("newest.aqi"), None).otherwise(limit)
        place = F.row_number().over(Window.partitionBy("station").orderBy("day"))
        stations = fresh.select("station").distinct()
        runs = (spark.read.parquet(days).where(bad).join(stations, "station", "left_semi")
                .withColumn("run", F.date_sub("day", place)).groupBy("station", "run")
                .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count("*").alias("days"),
                     F.max("newest.aqi").alias("peak_aqi"), F.avg("newest.aqi").alias("mean_aqi")).where("days > 1"))
        found = runs.groupBy("station").agg(F.collect_list(F.struct(*EPISODE)).alias("episodes"))
        upsert(stations.join(found, "station", "left").withColumn("bucket", _bucket("station")),
               paths.table, "bucket", ["station"])

    _run(readings_stream(spark, source, max_files_per_trigger).writeStream
         .option("checkpointLocation", paths.checkpoint).foreachBatch(handle))
    kind = "start_date: date, end_date: date, days: bigint, peak_aqi: double, mean_aqi: double"
    return _read_or_empty(spark, paths.table, f"station string, episodes array<struct<{kind}>>").select(
        "station", F.inline("episodes"))


def _read_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's columns as in ``schema``; no rows if no micro-batch has written it yet."""
    empty = spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*empty.columns) if path_exists(spark, table) else empty
