"""Delivered CSV files: headers, parsing, quarantine, ingest runs and the upsert."""

from __future__ import annotations

from airscore.operators import feed
from airscore.plans.feeds import current_table, feed_rows, ingest_new_files, quarantined_lines, upsert_current
from airscore.sources.store import RunLog
from conftest import reading, readings_df

BOM = "﻿"


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


# Made-up delivered files for the tests: city and station names are invented.
FILES = {
    "inbox/20200105/a.csv": [
        BOM + " 城市,日期 ,监测点, 质量等级 ,AQI指数, PM2.5 ,PM10,So2,No2,Co,O3\r",
        '"测试市",2020-01-04,9001A,良,60,30,50,10,20,0.8,60\r',
        "测试市,2020/1/5,9001A,优,40,NA,35.0,8,18,0.6,55\r",
        "",
        " 城市,日期 ,监测点, 质量等级 ,AQI指数, PM2.5 ,PM10,So2,No2,Co,O3",
        "测试市,2020-01-06,9001A,良,12..5,30,50,10,20,0.8,60",
        "测试市,2020-02-30,9001A,良,60,30,50,10,20,0.8,60",
        "测试市,2020-01-07,9001A,良,60,30",
    ],
    "inbox/20200106/b.csv": [
        "监测点,城市,日期,O3,Co,No2,So2,PM10,PM2.5,AQI指数,质量等级,备注",
        '9002A,另测试市,2020-01-05 00:00:00,70,1.1,25,9,80,45,90,良,"复核, 数据已修订"',
    ],
}


def test_headers_normalised(spark):
    heads = {r.file_name: r for r in feed.feed_headers(lines_df(spark, FILES)).collect()}
    a = heads["inbox/20200105/a.csv"]
    assert a.has_bom and a.columns[:4] == ["city", "obs_date", "station", "grade"]
    assert heads["inbox/20200106/b.csv"].columns[-1] == "备注"


def test_parse_keeps_good_lines_and_quarantines_bad(spark):
    parsed = feed.parse_feed(lines_df(spark, FILES)).collect()
    by_line = {(r.file_name, r.line_no): r for r in parsed}
    good = {k: r for k, r in by_line.items() if r.reason is None}
    assert set(good) == {("inbox/20200105/a.csv", 2), ("inbox/20200105/a.csv", 3),
                         ("inbox/20200106/b.csv", 2)}
    assert good[("inbox/20200105/a.csv", 2)].city == "测试市"
    assert good[("inbox/20200105/a.csv", 3)].pm25 is None
    assert good[("inbox/20200105/a.csv", 3)].pm10 == 35.0
    b = good[("inbox/20200106/b.csv", 2)]
    assert b.station == "9002A" and b.aqi == 90.0 and b.o3 == 70.0 and str(b.obs_date) == "2020-01-05"
    reasons = {k[1]: r.reason for k, r in by_line.items() if r.reason}
    assert reasons == {6: "bad_number", 7: "bad_date", 8: "field_count"}


def test_twice_delivered_file_counts_once(spark):
    twice = lines_df(spark, FILES).unionByName(lines_df(spark, {"inbox/20200106/b.csv": FILES["inbox/20200106/b.csv"]}))
    rows = feed.ingest_feed(twice).collect()
    assert len(rows) == 3
    heads = {r.file_name: r.deliveries for r in feed.feed_headers(twice).collect()}
    assert heads["inbox/20200106/b.csv"] == 2


def test_ingest_runs_never_load_a_file_twice(spark, scratch):
    store = RunLog(spark, scratch + "/feed")
    first = {"inbox/20200105/a.csv": FILES["inbox/20200105/a.csv"]}
    assert ingest_new_files(store, lines_df(spark, first)) is not None
    assert feed_rows(store).count() == 2
    assert ingest_new_files(store, lines_df(spark, first)) is None
    ingest_new_files(store, lines_df(spark, FILES))
    assert feed_rows(store).count() == 3
    assert quarantined_lines(store).count() == 3


def test_uncommitted_run_is_invisible(spark, scratch):
    store = RunLog(spark, scratch + "/feed")
    parsed = feed.parse_feed(lines_df(spark, FILES))
    store.write("rows", "crashed-run", feed.good_feed_rows(parsed))
    assert feed_rows(store).count() == 0
    ingest_new_files(store, lines_df(spark, FILES))
    assert feed_rows(store).count() == 3


def test_files_may_arrive_in_pieces(spark, scratch):
    whole = lines_df(spark, FILES)
    want = sorted(feed.ingest_feed(whole).collect())
    head, rest = whole.where("line_no <= 2"), whole.where("line_no > 2")
    for name, parts in (("head-first", [head, rest, rest]), ("head-last", [rest, head, whole])):
        store = RunLog(spark, f"{scratch}/{name}")
        for part in parts:
            ingest_new_files(store, part)
        assert sorted(feed_rows(store).collect()) == want
        assert quarantined_lines(store).count() == 3
    store = RunLog(spark, f"{scratch}/no-header")
    ingest_new_files(store, rest)
    assert {r.reason for r in quarantined_lines(store).collect()} == {feed.NO_HEADER}


def test_doubled_pieces_of_equal_length_are_all_loaded(spark, scratch):
    whole = lines_df(spark, FILES).where("file_name = 'inbox/20200105/a.csv'")
    store = RunLog(spark, scratch + "/feed")
    for piece in (whole.where("line_no in (1, 2)"), whole.where("line_no in (3, 4)")):
        ingest_new_files(store, piece.unionByName(piece))
    assert sorted(r.line_no for r in feed_rows(store).collect()) == [2, 3]
    assert ingest_new_files(store, whole.where("line_no in (3, 4)")) is None


def test_merge_prefers_newer_and_is_idempotent(spark, scratch):
    from datetime import datetime
    rows = readings_df(spark, [
        reading(1, station="9001A", obs_date="2020-01-04", aqi=10.0, loaded_at=datetime(2020, 1, 5, 6)),
        reading(2, station="9001A", obs_date="2020-01-05", aqi=11.0, loaded_at=datetime(2020, 1, 5)),
        reading(3, station="9003A", obs_date="2020-01-05", aqi=12.0, loaded_at=datetime(2020, 1, 6)),
    ])
    rows.write.parquet(scratch + "/landed")
    landed = spark.read.parquet(scratch + "/landed")
    store = RunLog(spark, scratch + "/feed")
    ingest_new_files(store, lines_df(spark, FILES))
    merged = {(r.station, str(r.obs_date)): r for r in feed.merge_feed(landed, feed_rows(store)).collect()}
    assert merged[("9001A", "2020-01-04")].origin == "landed"
    assert merged[("9001A", "2020-01-05")].origin == "feed"
    assert merged[("9003A", "2020-01-05")].origin == "landed"
    table = current_table(spark, scratch)
    upsert_current(table, store, landed)
    once = sorted(spark.read.parquet(table).select(*feed.MERGED_COLUMNS).collect())
    ingest_new_files(store, lines_df(spark, FILES))
    upsert_current(table, store, landed)
    assert sorted(spark.read.parquet(table).select(*feed.MERGED_COLUMNS).collect()) == once
    assert {(r.station, str(r.obs_date)): r.origin for r in once} == {
        k: v.origin for k, v in merged.items()}

    def check(mode, *more):
        readings_df(spark, more).write.mode(mode).parquet(scratch + "/landed")
        now = spark.read.parquet(scratch + "/landed")
        upsert_current(table, store, now)
        assert sorted(spark.read.parquet(table).select(*feed.MERGED_COLUMNS).collect()) == sorted(
            feed.merge_feed(now, feed_rows(store)).collect())

    check("append", reading(4, station="9001A", obs_date="2020-01-04", aqi=20.0, loaded_at=datetime(2020, 2, 1)),
          reading(5, station="9009A", obs_date="2020-03-04"))
    check("overwrite", reading(6, station="9009A", obs_date="2020-04-04"))


def test_lines_with_a_great_many_fields_or_an_open_quote_are_set_aside(spark):
    # Made up to be broken: quoted fields without end, and a quote that is never closed.
    lines = ["城市,监测点,日期,AQI指数", '"北,市",9001A,2020-01-05,"7"',
             "市,9001A,2020-01-05,7" + ',"x, y"' * 100_000, '市,"9001A,2020-01-05,7']
    parsed = feed.parse_feed(lines_df(spark, {"inbox/20200106/a.csv": lines}))
    found = {r.line_no: r for r in parsed.drop("line").collect()}
    assert (found[2].reason, found[2].city, found[2].aqi) == (None, "北,市", 7.0)
    assert found[3].reason == found[4].reason == "field_count"


def test_delivery_report_tells_what_each_file_would_do(spark):
    from datetime import datetime
    landed = readings_df(spark, [
        reading(1, station="1A", obs_date="2020-01-04", aqi=10.0, loaded_at=datetime(2020, 1, 4)),
        reading(2, station="1A", obs_date="2020-01-04", aqi=40.0, loaded_at=datetime(2020, 1, 5)),
        reading(3, station="2A", obs_date="2020-01-04", aqi=10.0, loaded_at=datetime(2020, 1, 9))])
    header = "日期,监测点,AQI指数"
    files = {"inbox/20200105/a.csv": [header, "2020-01-04,1A,50", "2020-01-04,2A,50", "2020/1/5,1A,", "never,1A,5"],
             "inbox/20200106/b.csv": [header], "inbox/none.csv": [header, "2020-01-04,,5", "2020-01-04,1A,5"]}
    lines = lines_df(spark, files)
    assert sorted(map(tuple, feed.delivery_report(lines.union(lines), landed).collect())) == [
        ("inbox/20200105/a.csv", 3, 1, 1, 1, 1, 10.0), ("inbox/20200106/b.csv", 0, 0, 0, 0, 0, None),
        ("inbox/none.csv", 2, 0, 1, 0, 1, None)]
