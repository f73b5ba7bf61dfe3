"""Streaming jobs over a table folder: its tables are read as arriving files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from airscore.plans.feeds import PARSER_REVISION, feed_store
from airscore.session import work_path
from airscore.sources.store import RunLog
from airscore.streaming import readings as S
from airscore.streaming.feed import feed_ingest_stream

# Revision of the streaming plans; checkpoints of another revision are not resumed.
STREAM_REVISION = 5


def _paths(spark: SparkSession, name: str, source: str) -> S.StreamPaths:
    key = hashlib.md5(f"{source}|{STREAM_REVISION}".encode()).hexdigest()[:12]
    root = work_path(spark, "streams", name, key)
    return S.StreamPaths(checkpoint=f"{root}/checkpoint", table=f"{root}/table")


def _readings_source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/aq_readings.parque[t]"


def streamed_city_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _readings_source(tables_dir)
    return S.city_kpi_stream(spark, source, _paths(spark, "city_kpis", source))


def streamed_late_grade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _readings_source(tables_dir)
    paths = _paths(spark, "late_grade_counts", source)
    return S.late_grade_count_stream(spark, source, paths, paths.table + "-late-rows")


def streamed_latest_station_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _readings_source(tables_dir)
    return S.latest_station_stream(spark, source, _paths(spark, "latest_station", source))


def streamed_pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _readings_source(tables_dir)
    paths = _paths(spark, "pollution_episodes", source)
    return S.pollution_episode_stream(spark, source, paths, paths.table + "-late-rows")


def streamed_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = f"{tables_dir.rstrip('/')}/feed_lines.parque[t]"
    paths = _paths(spark, "feed_ingest", source)
    base = feed_store(spark, f"{source}|stream|{PARSER_REVISION}")
    store = RunLog(spark, base.root)
    return feed_ingest_stream(spark, source, store, paths.checkpoint)
