"""The recurring run: from newly delivered files to every city's statistics.

New files are parsed and merged into the current readings, of which only the
months they touch are rewritten. Outlier fences hold for all readings together,
so a change anywhere means cleaning again; without one, the run ends there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airscore.operators import cleaning, feed, reports
from airscore.plans.feeds import refresh_current
from airscore.plans.readings import input_version
from airscore.session import path_exists
from airscore.sources.sinks import write_table


def summarise_current(current: DataFrame, out_dir: str) -> None:
    """Clean the current readings and replace the tables ``cleaned_readings`` and ``city_stats`` in ``out_dir``."""
    spark = current.sparkSession
    complete = cleaning.with_derived_columns(cleaning.drop_incomplete(current))
    keep, _ = cleaning.outlier_rounds(complete)
    write_table(complete.where(keep), f"{out_dir}/cleaned_readings")
    write_table(reports.city_stats(spark.read.parquet(f"{out_dir}/cleaned_readings"), extra=[
        F.count("*").alias("readings"), F.max("obs_date").alias("latest_date")]), f"{out_dir}/city_stats")


def refreshed_city_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in what was delivered since the last run and return every city's statistics.

    Running after each delivery ends in the same tables as one run over all of
    them. The state of the current readings that the statistics belong to is
    recorded last, so a run that was stopped is made good by the next one.
    """
    table = refresh_current(spark, tables_dir)
    out_dir = f"{table}-summary"
    state, now = f"{out_dir}/state", str(input_version(spark, table))
    if not path_exists(spark, f"{state}/_SUCCESS") or spark.read.text(state).first()["value"] != now:
        summarise_current(spark.read.parquet(table).select(*feed.MERGED_COLUMNS), out_dir)
        spark.createDataFrame([(now,)], "value string").coalesce(1).write.mode("overwrite").text(state)
    return spark.read.parquet(f"{out_dir}/city_stats")
