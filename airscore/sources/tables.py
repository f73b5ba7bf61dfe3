"""Readers for the Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airscore.schema import READINGS_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed daily readings, columns in their stored order."""
    return read_table(spark, tables_dir, "aq_readings").select(*READINGS_COLUMNS)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files, one row per text line."""
    return read_table(spark, tables_dir, "feed_lines").select("file_name", "line_no", "line")


def read_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry of saved model bundles."""
    return read_table(spark, tables_dir, "saved_models")
