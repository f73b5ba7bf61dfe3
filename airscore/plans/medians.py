"""Medians of any period from stored daily summaries.

A median cannot be had from the medians of its days, but quantile sketches can
be merged. One small sketch for each city and day is kept; a month, a year or
the whole time merges those of its days and never goes back to the readings.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airscore.functions.dates import parse_obs_date
from airscore.operators.comparisons import by_station, known, newest_days
from airscore.session import work_path
from airscore.sources.store import new_files, replace_partitions
from airscore.sources.tables import read_readings

# Sketches of this size miss the middle rank by some 0.3% of the values; below so many values they are exact.
SKETCH_SIZE = 1600
MEASURES = ["aqi", "pm25"]
SUMMARY_REVISION = 1


def daily_summaries(readings: DataFrame) -> DataFrame:
    """(month, city, day, readings, sketches) over the newest version of each station's day."""
    return newest_days(readings).where(known(*MEASURES)).groupBy("city", "day").agg(
        F.count("*").alias("readings"),
        *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]).withColumn("month", _month("day"))


def _month(day: str):
    return F.year(day) * 100 + F.month(day)


def renew_summaries(table: str, readings: DataFrame) -> None:
    """Summarise the days that newly landed files touch, and no others.

    A day's summaries are made anew from all its readings, since a revised one
    may change its value or its city. Landed files are noted last; after a stop
    the same days are renewed again.
    """
    spark, log = readings.sparkSession, f"{table}-files"
    files, fresh = new_files(readings, log)
    if fresh is None:
        (daily_summaries(by_station(readings)).hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("month").parquet(table))
        files.write.mode("overwrite").parquet(log)
    elif fresh:
        day = parse_obs_date("obs_date")
        days = readings.where(F.col("_metadata.file_path").isin(*fresh)).select(day.alias("day")).where(
            "day is not null").distinct()
        months = [r[0] for r in days.select(_month("day")).distinct().collect()]
        if months:
            renewed = daily_summaries(readings.join(days, day == days["day"], "left_semi"))
            others = spark.read.parquet(table).where(F.col("month").isin(*months)).join(days, "day", "left_anti")
            # A row without a city stands for each renewed day, so that a month whose readings all went is replaced too.
            marks = days.select("day", F.lit(0).cast("long").alias("readings"), _month("day").alias("month"))
            replace_partitions(others.unionByName(renewed).unionByName(marks, allowMissingColumns=True), table, "month")
        files.where(F.col("file").isin(*fresh)).write.mode("append").parquet(log)


def period_medians(summaries: DataFrame) -> DataFrame:
    """Median AQI and PM2.5 of each city for every month (2019-03), year (2019) and the whole time (all)."""
    periods = F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit("all"))
    merged = summaries.where("readings > 0").withColumn("period", F.explode(periods)).groupBy("city", "period").agg(
        F.sum("readings").alias("readings"), *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
    return merged.select("city", "period", "readings", *[
        F.kll_sketch_get_quantile_double(m, F.lit(0.5)).alias(f"{m}_median") for m in MEASURES])


def city_period_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in newly landed readings and return every city's medians of all periods."""
    key = hashlib.md5(f"{tables_dir}|medians|{SUMMARY_REVISION}".encode()).hexdigest()[:12]
    table = work_path(spark, "medians", key)
    renew_summaries(table, read_readings(spark, tables_dir))
    return period_medians(spark.read.parquet(table))
