"""Streaming jobs give the batch answer for any batching and across restarts."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from conftest import reading, readings_df
from pyspark.sql import Window
from pyspark.sql import functions as F

from airscore.functions.numeric import nan_to_null
from airscore.sources.store import RunLog
from airscore.sources.tables import read_feed_lines, read_readings
from airscore.streaming import readings as S
from airscore.streaming.feed import feed_ingest_stream
from airscore.plans.feeds import feed_rows, ingest_new_files


def stage(df, folder, chunks, order_col, only=None):
    """Write ``df`` as ``chunks`` files in ``order_col`` order, one sub-folder per chunk.

    ``only`` limits the write to some chunk numbers, to let files arrive later.
    """
    ordered = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        if only is not None and i not in only:
            continue
        ordered.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))


def sources(folder):
    return os.path.join(folder, "*")


@pytest.fixture(scope="module")
def landed(spark, small_tables):
    return read_readings(spark, small_tables).cache()


def batch_city_kpis(landed):
    d = landed.dropDuplicates(["reading_id"])
    return sorted(d.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(nan_to_null("aqi")).alias("aqi_mean"),
        F.avg(nan_to_null("pm25")).alias("pm25_mean"),
        F.max("loaded_at").alias("last_loaded_at")).collect())


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_city_kpis_any_batching_and_restart(spark, landed, scratch):
    staged = os.path.join(scratch, "landing")
    stage(landed, staged, 4, "loaded_at")
    expected = rounded(batch_city_kpis(landed))
    one = S.StreamPaths(os.path.join(scratch, "ck1"), os.path.join(scratch, "t1"))
    assert rounded(S.city_kpi_stream(spark, sources(staged), one, 1).collect()) == expected
    whole = S.StreamPaths(os.path.join(scratch, "ck2"), os.path.join(scratch, "t2"))
    assert rounded(S.city_kpi_stream(spark, sources(staged), whole).collect()) == expected


def test_city_kpis_resume_after_stop(spark, landed, scratch):
    live = os.path.join(scratch, "landing-live")
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "t"))
    stage(landed, live, 4, "loaded_at", only={1, 2})
    S.city_kpi_stream(spark, sources(live), paths, 1)
    stage(landed, live, 4, "loaded_at", only={3, 4})
    got = S.city_kpi_stream(spark, sources(live), paths, 1).collect()
    assert rounded(got) == rounded(batch_city_kpis(landed))


def test_late_files_and_copies_in_other_batches_count_once(spark, landed, scratch):
    live = os.path.join(scratch, "landing-late")
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "t"))
    for chunk in (3, 1, 2):
        stage(landed, live, 3, "loaded_at", only={chunk})
        S.city_kpi_stream(spark, sources(live), paths)
    landed.where("reading_id % 5 = 0").coalesce(1).write.parquet(os.path.join(live, "again"))
    got = S.city_kpi_stream(spark, sources(live), paths).collect()
    assert rounded(got) == rounded(batch_city_kpis(landed))


def test_latest_station_and_late_counts(spark, landed, scratch):
    from airscore.functions.dates import day_start_utc, parse_obs_date
    staged = os.path.join(scratch, "landing")
    stage(landed, staged, 3, "loaded_at")
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "t"))
    got = {r.station: r.reading_id for r in S.latest_station_stream(spark, sources(staged), paths, 1).collect()}
    typed = landed.withColumn("d", parse_obs_date("obs_date")).where("d is not null")
    best = typed.groupBy("station").agg(F.max(F.struct("d", "loaded_at", "reading_id")).alias("b"))
    assert got == {r.station: r.b.reading_id for r in best.collect()}

    paths2 = S.StreamPaths(os.path.join(scratch, "ck2"), os.path.join(scratch, "t2"))
    late_path = os.path.join(scratch, "late")
    counts = S.late_grade_count_stream(spark, sources(staged), paths2, late_path, 1)
    d = typed.dropDuplicates(["reading_id"])
    late = F.col("loaded_at") > day_start_utc(F.date_add("d", 8))
    want = d.where(~late).groupBy("city", F.col("d").alias("obs_date"), "grade").count()
    assert sorted(counts.collect()) == sorted(tuple(r) for r in want.collect())
    assert spark.read.parquet(late_path).count() == d.where(late).count()


def test_episodes_follow_corrections_in_any_batching(spark, scratch):
    def row(i, day, aqi, landed):
        return reading(i, station="1A", obs_date=f"2020-01-{day:02d}", aqi=aqi, loaded_at=datetime(2020, 1, landed))

    # Two episodes that a correction joins, one that it removes, and a late row that changes nothing.
    rows = [row(1, 1, 250.0, 2), row(2, 2, 300.0, 3), row(3, 3, 100.0, 4), row(4, 4, 260.0, 5), row(5, 5, 270.0, 6),
            row(6, 8, 400.0, 9), row(7, 9, 400.0, 10), row(8, 3, 240.0, 11), row(9, 9, float("nan"), 12), row(10, 1, 1.0, 25)]
    want = [("1A", date(2020, 1, 1), date(2020, 1, 5), 5, 300.0, 264.0)]
    for name, chunks in (("one", 1), ("each", 10)):
        live = os.path.join(scratch, name)
        stage(readings_df(spark, rows), live, chunks, "loaded_at", only=set(range(1, chunks)) or {1})
        paths = S.StreamPaths(f"{live}-ck", f"{live}-t")
        found = S.pollution_episode_stream(spark, sources(live), paths, f"{live}-late", max_files_per_trigger=4)
        if chunks > 1:
            stage(readings_df(spark, rows), live, chunks, "loaded_at", only={chunks})
            found = S.pollution_episode_stream(spark, sources(live), paths, f"{live}-late")
        assert [tuple(r) for r in found.collect()] == want
        assert [r.reading_id for r in spark.read.parquet(f"{live}-late").collect()] == [10]


def test_feed_stream_matches_batch_ingest(spark, small_tables, scratch):
    lines = read_feed_lines(spark, small_tables)
    staged = os.path.join(scratch, "inbox")
    stage(lines, staged, 3, "file_name")
    store = RunLog(spark, os.path.join(scratch, "store"))
    got = feed_ingest_stream(spark, sources(staged), store, os.path.join(scratch, "ck"), 1)
    batch_store = RunLog(spark, os.path.join(scratch, "batch"))
    ingest_new_files(batch_store, lines)
    assert sorted(got.collect()) == sorted(feed_rows(batch_store).collect())


def test_copies_of_one_reading_in_one_file_are_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copies = readings_df(spark, [reading(1)] * 1000).coalesce(1)
        sizes = [r["count"] for r in S.spread(copies).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 1000 and max(sizes) < 500
