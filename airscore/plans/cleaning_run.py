"""The cleaning run end to end: read, clean, write the cleaned and statistics tables.

Both tables are replaced on every run, so running twice on the same input
leaves the same tables. The run also records its three row counts. The
returned rows are read back from the written cleaned table, which cuts the
lineage of the cleaning plan.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airscore.operators import cleaning, reports
from airscore.plans.readings import cleaning_result
from airscore.session import work_path
from airscore.sources.sinks import read_written, write_table
from airscore.sources.tables import read_readings

log = logging.getLogger(__name__)

CITY_STATS_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ["aqi_mean", "aqi_median", "aqi_min", "aqi_max", "pm25_mean", "pm25_median",
        "score_mean", "score_median"]])


@dataclass
class CleaningRun:
    cleaned: DataFrame
    city_stats: DataFrame
    audit: DataFrame
    cleaned_path: str
    stats_path: str
    audit_path: str


def run_cleaning(readings: DataFrame, out_dir: str, stats_format: str = "csv",
                 result: cleaning.CleaningResult | None = None) -> CleaningRun:
    """Clean ``readings`` and replace the tables under ``out_dir``.

    ``cleaned_readings`` is Parquet; ``city_stats`` is CSV with one flat
    header row by default; ``cleaning_audit`` holds the three row counts.
    """
    spark = readings.sparkSession
    result = result or cleaning.clean(readings)
    cleaned_path = f"{out_dir}/cleaned_readings"
    stats_path = f"{out_dir}/city_stats"
    audit_path = f"{out_dir}/cleaning_audit"
    schema = result.cleaned.schema
    write_table(result.cleaned, cleaned_path)
    cleaned = read_written(spark, cleaned_path, schema)
    write_table(reports.city_stats(cleaned), stats_path, stats_format)
    audit = cleaning.cleaning_audit(readings, result)
    write_table(audit.coalesce(1), audit_path)
    for row in audit.collect():
        log.info("cleaning run: %s rows %s", row["stage"], row["rows"])
    return CleaningRun(cleaned, read_written(spark, stats_path, CITY_STATS_SCHEMA, stats_format),
                       read_written(spark, audit_path, audit.schema), cleaned_path, stats_path,
                       audit_path)


def clean_and_summarise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning over a table folder; return the cleaned rows as written."""
    key = hashlib.md5(tables_dir.encode()).hexdigest()[:12]
    out = work_path(spark, "tables", key)
    return run_cleaning(read_readings(spark, tables_dir), out,
                        result=cleaning_result(spark, tables_dir)).cleaned


def _export_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    key = hashlib.md5(tables_dir.encode()).hexdigest()[:12]
    return work_path(spark, "exports", key, name)


def export_cleaned_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the cleaned-readings CSV export (UTF-8, one header row); return it read back."""
    cleaned = cleaning_result(spark, tables_dir).cleaned
    path = _export_dir(spark, tables_dir, "cleaned_readings_csv")
    write_table(cleaned, path, "csv")
    return read_written(spark, path, cleaned.schema, "csv")


def export_city_stats_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the city-statistics CSV export (one flat header row); return it read back."""
    stats = reports.city_stats(cleaning_result(spark, tables_dir).cleaned)
    path = _export_dir(spark, tables_dir, "city_stats_csv")
    write_table(stats, path, "csv")
    return read_written(spark, path, CITY_STATS_SCHEMA, "csv")
