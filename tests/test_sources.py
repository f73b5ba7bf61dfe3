"""CSV exports in and out: header mapping, missing tokens, round trips."""

from __future__ import annotations

import os

from airscore.operators import cleaning, reports
from airscore.plans.cleaning_run import CITY_STATS_SCHEMA, run_cleaning
from airscore.sources import sinks
from airscore.sources.csv_files import csv_scan, typed_day
from airscore.sources.sinks import read_written, write_table
from conftest import reading, readings_df

# A made-up export: padded header names behind a byte-order mark, missing
# tokens, a junk number and a quoted field holding a comma.
EXPORT = (
    "﻿ 城市,日期 ,质量等级, AQI指数 ,PM2.5,PM10,So2,No2,Co,O3,备注\n"
    "测试市,2020-01-01,良,60,30,50,10,20,0.8,60,\n"
    "测试市,2020/1/2,优,NA,25,#N/A,9,18,0.7,55,\"复核, 已修订\"\n"
    "测试市,2020-01-03,良,12..5,31,51,11,21,0.9,61,\n"
)


def test_csv_scan_maps_headers_and_nulls_tokens(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EXPORT)
    df = typed_day(csv_scan(spark, path))
    assert df.columns[:4] == ["city", "obs_date", "grade", "aqi"] and "备注" in df.columns
    rows = sorted(df.collect(), key=lambda r: r.obs_date)
    assert rows[0].aqi == 60.0 and rows[1].aqi is None and rows[1].pm10 is None
    assert rows[2].aqi is None and rows[1]["备注"] == "复核, 已修订"


def test_cleaning_run_tables_round_trip(spark, scratch):
    rows = [reading(i, aqi=50.0 + i % 9, obs_date=f"2021-{1 + i % 12:02d}-10") for i in range(60)]
    run = run_cleaning(readings_df(spark, rows), os.path.join(scratch, "out"))
    expected = sorted(cleaning.clean_readings(readings_df(spark, rows)).collect())
    assert sorted(run.cleaned.collect()) == expected
    stats = read_written(spark, run.stats_path, CITY_STATS_SCHEMA, "csv").collect()
    assert sorted(stats) == sorted(reports.city_stats(run.cleaned).collect())
    again = run_cleaning(readings_df(spark, rows), os.path.join(scratch, "out"))
    assert sorted(again.cleaned.collect()) == expected
    assert {r.stage: r.rows for r in again.audit.collect()} == {
        "loaded": 60, "complete": 60, "cleaned": len(expected)}


def test_csv_sink_round_trip(spark, scratch):
    df = spark.createDataFrame([("测试市", 1.5), ("另, 测试市", None)], "city string, v double")
    path = os.path.join(scratch, "t")
    write_table(df, path, "csv")
    back = read_written(spark, path, df.schema, "csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_sink_refuses_to_replace_a_foreign_folder(spark, scratch):
    import pytest

    from airscore.sources.sinks import NotATableError
    foreign = os.path.join(scratch, "user-folder")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as fh:
        fh.write("kept")
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(NotATableError):
        write_table(df, foreign)
    assert os.path.exists(os.path.join(foreign, "notes.txt"))
    table = os.path.join(scratch, "table")
    write_table(df, table)
    write_table(df, table)
    assert spark.read.parquet(table).count() == 1


def test_csv_files_do_not_grow_with_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_CSV_FILE", 10)
    rows = spark.range(95, numPartitions=1).selectExpr("id", "concat('a\n', id) AS text")
    sinks.write_table(rows, f"{scratch}/lines", "csv")
    back = sinks.read_written(spark, f"{scratch}/lines", rows.schema, "csv")
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == sorted(rows.collect())
