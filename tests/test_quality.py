"""Data-quality operators: copies, restatements and rule checks."""

from __future__ import annotations

from datetime import datetime

from airscore.operators import quality
from conftest import reading, readings_df


def test_dedupe_is_idempotent_and_keeps_restatements(spark):
    rows = [reading(1), reading(1), reading(2, loaded_at=datetime(2020, 2, 1))]
    once = quality.dedupe_readings(readings_df(spark, rows))
    twice = quality.dedupe_readings(once)
    assert sorted(r.reading_id for r in once.collect()) == [1, 2]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_current_readings_newest_version_wins(spark):
    rows = [reading(1, loaded_at=datetime(2020, 1, 2)), reading(1, loaded_at=datetime(2020, 1, 2)),
            reading(5, loaded_at=datetime(2020, 3, 1), city="新测试市"),
            reading(9, loaded_at=datetime(2020, 3, 1), city="另测试市"),
            reading(7, obs_date="2020-13-01")]
    got = quality.current_readings(readings_df(spark, rows)).collect()
    assert len(got) == 1
    assert got[0].reading_id == 9 and got[0].versions == 3 and got[0].city == "另测试市"


def test_validate_lists_every_broken_rule(spark):
    # Dirty values below are made up for the test.
    rows = [reading(1), reading(2, city="　测试市", so2=-999.0), reading(3, grade="无", obs_date="#N/A"),
            reading(4, pm25=float("nan")), reading(4, pm25=float("nan")), reading(5, grade=None)]
    got = {r.reading_id: r.reasons for r in quality.validate_readings(readings_df(spark, rows)).collect()}
    assert got == {2: ["negative_value", "padded_city"], 3: ["bad_date", "unknown_grade"],
                   4: ["missing_value"], 5: ["missing_value"]}


def test_station_coverage_counts_days_once(spark):
    rows = [reading(1, obs_date="2020-01-01"), reading(2, obs_date="2020-01-01"),
            reading(3, obs_date="2020-01-04"), reading(4, obs_date="2020-01-05", city=" 测试市"),
            reading(5, obs_date="bad")]
    got = quality.station_coverage(readings_df(spark, rows)).first()
    assert (got.days_with_reading, got.missing_days) == (3, 2)
    assert got.city == "测试市" and abs(got.coverage - 0.6) < 1e-12


def test_city_spelling_variants_lists_only_names_to_repair(spark):
    # Made-up city names with the padding seen in delivered data.
    rows = [reading(1, city="测试市"), reading(2, city="测试市 "), reading(2, city="测试市 "),
            reading(3, city="另测试市")]
    got = quality.city_spelling_variants(readings_df(spark, rows)).collect()
    assert len(got) == 1
    assert got[0].city == "测试市" and got[0].variants == {"测试市": 1, "测试市 ": 1}


def test_restatement_drift_first_against_newest(spark):
    rows = [reading(1, aqi=60.0, grade="良", loaded_at=datetime(2020, 1, 2)),
            reading(1, aqi=60.0, grade="良", loaded_at=datetime(2020, 1, 2)),
            reading(2, aqi=120.0, grade="轻度污染", loaded_at=datetime(2020, 1, 12)),
            reading(3, station="9002A", aqi=50.0)]
    got = quality.restatement_drift(readings_df(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.versions, r.first_aqi, r.newest_aqi, r.aqi_change) == (2, 60.0, 120.0, 60.0)
    assert r.grade_changed and r.delay_days == 10


def test_pollution_episodes_use_newest_versions_and_consecutive_days(spark):
    rows = [reading(1, obs_date="2020-01-01", aqi=250.0),
            reading(2, obs_date="2020-01-02", aqi=180.0, loaded_at=datetime(2020, 1, 3)),
            reading(3, obs_date="2020-01-02", aqi=260.0, loaded_at=datetime(2020, 1, 9)),
            reading(4, obs_date="2020-01-03", aqi=float("nan")),
            reading(5, obs_date="2020-01-05", aqi=300.0), reading(6, obs_date="2020-01-06", aqi=320.0),
            reading(7, obs_date="2020-01-07", aqi=100.0), reading(8, obs_date="2020-01-09", aqi=400.0)]
    got = sorted((str(r.start_day), r.days, r.peak_aqi)
                 for r in quality.pollution_episodes(readings_df(spark, rows)).collect())
    assert got == [("2020-01-01", 2, 260.0), ("2020-01-05", 2, 320.0)]


def test_exceedance_days_count_station_days_once(spark):
    rows = [reading(1, obs_date="2020-01-01", aqi=150.0, loaded_at=datetime(2020, 1, 2)),
            reading(2, obs_date="2020-01-01", aqi=90.0, loaded_at=datetime(2020, 1, 5)),
            reading(3, obs_date="2020-01-02", aqi=250.0), reading(3, obs_date="2020-01-02", aqi=250.0),
            reading(4, obs_date="2020-01-03", aqi=float("nan")),
            reading(5, station="9002A", obs_date="2020-01-01", aqi=120.0)]
    got = quality.exceedance_days(readings_df(spark, rows)).first()
    assert (got.station_days, got.days_over_100, got.days_over_200) == (4, 2, 1)
    assert got.worst_station == "9002A"
