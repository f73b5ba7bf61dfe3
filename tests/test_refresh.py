"""Statistics after several deliveries are those of one run over everything."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from airscore.operators import feed
from airscore.plans import feeds, refresh
from airscore.sources.tables import read_feed_lines, read_readings

MEASURES = ["aqi", "pm25", "pm10", "so2", "no2", "co", "o3"]
SCORES = "MAP {'优': 100, '良': 80, '轻度污染': 60, '中度污染': 40, '重度污染': 20, '严重污染': 0}"


def statistics_sql(current):
    """DuckDB statement of the statistics over merged readings: seven outlier rounds, then one row per city."""
    complete = " AND ".join(["city IS NOT NULL", "grade IS NOT NULL"]
                            + [f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASURES])
    steps = [f"r0 AS (SELECT *, {SCORES}[grade] AS score FROM {current} WHERE {complete})"]
    for i, m in enumerate(MEASURES):
        quartiles = f"SELECT quantile_cont({m}, 0.25) AS a, quantile_cont({m}, 0.75) AS b FROM r{i}"
        steps.append(f"r{i + 1} AS (SELECT r{i}.* FROM r{i}, ({quartiles}) "
                     f"WHERE {m} BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a))")
    values = ["avg(aqi)", "median(aqi)", "min(aqi)", "max(aqi)", "avg(pm25)", "median(pm25)", "avg(score)", "median(score)"]
    rounded = ", ".join(f"round_even({v} * 100, 0) / 100" for v in values)
    return f"WITH {', '.join(steps)} SELECT city, count(*), max(obs_date), {rounded} FROM r7 GROUP BY city ORDER BY city"


@pytest.fixture()
def deliver(spark, small_tables, scratch):
    """Put the landed readings and those feed files that a condition picks into a new table folder, or add to it."""
    def add(name, files, readings=None):
        folder = os.path.join(scratch, name)
        read_feed_lines(spark, small_tables).where(files).coalesce(1).write.mode("append").parquet(
            f"{folder}/feed_lines.parquet")
        if readings:
            read_readings(spark, small_tables).where(readings).coalesce(1).write.mode("append").parquet(
                f"{folder}/aq_readings.parquet")
        return folder
    return add


def test_deliveries_one_by_one_end_like_one_run(spark, deliver):
    half = "hash(file_name) % 2 = 0"
    whole = deliver("whole", "true", "true")
    want = refresh.refreshed_city_statistics(spark, whole).collect()
    merged = spark.read.parquet(feeds.current_table(spark, whole)).select(*feed.MERGED_COLUMNS).toPandas()
    assert [tuple(r) for r in want] == [
        (r[0], r[1], r[2], *r[3:]) for r in duckdb.sql(statistics_sql("merged")).fetchall()]

    parts = deliver("parts", half, "reading_id % 3 <> 0")
    first = refresh.refreshed_city_statistics(spark, parts).collect()
    deliver("parts", f"NOT ({half})", "reading_id % 3 = 0")
    assert refresh.refreshed_city_statistics(spark, parts).collect() == want != first
    summary = f"{feeds.current_table(spark, parts)}-summary/city_stats"
    before = sorted(os.listdir(summary))
    deliver("parts", half)
    assert refresh.refreshed_city_statistics(spark, parts).collect() == want
    assert sorted(os.listdir(summary)) == before


def test_an_incomplete_newest_version_is_not_replaced_by_an_older_one(spark, scratch):
    rows = [("市", "9001A", "2020-01-05", 50.0, 1), ("市", "9001A", "2020-01-05", None, 2), ("市", "9001A", "2020-01-06", 60.0, 3)]
    landed = spark.createDataFrame(rows, "city string, station string, obs_date string, aqi double, reading_id long")
    landed.select("reading_id", "city", "station", "obs_date", F.lit("良").alias("grade"), "aqi",
                  *[F.lit(1.0).alias(m) for m in MEASURES[1:]],
                  F.timestamp_seconds("reading_id").alias("loaded_at"), F.lit("made up").alias("source_file")
                  ).write.parquet(f"{scratch}/aq_readings.parquet")
    spark.createDataFrame([], "file_name string, line_no int, line string").write.parquet(f"{scratch}/feed_lines.parquet")
    found = refresh.refreshed_city_statistics(spark, scratch).collect()
    assert [(r.city, r.readings, str(r.latest_date), r.aqi_mean) for r in found] == [("市", 1, "2020-01-06", 60.0)]
