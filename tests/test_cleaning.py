"""Cleaning: null and date drop, quartiles, fences and the sequential outlier rounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airscore.operators import cleaning
from conftest import reading, readings_df


def values_df(spark, values, name="aqi"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


def test_iqr_bounds_linear_quartiles(spark):
    row = cleaning.iqr_bounds(values_df(spark, [1, 2, 3, 4]), ["aqi"]).first()
    assert (row.q1, row.q3, row.lower, row.upper) == (1.75, 3.25, -0.5, 5.5)


def test_iqr_bounds_empty_is_null(spark):
    row = cleaning.iqr_bounds(values_df(spark, [1]).where("false"), ["aqi"]).first()
    assert row.q1 is None and row.lower is None


def test_iqr_filter_keeps_value_on_fence(spark):
    kept = cleaning.iqr_filter(values_df(spark, [1, 2, 3, 4, 7]), "aqi")
    assert sorted(r.aqi for r in kept.collect()) == [1, 2, 3, 4, 7]


def test_iqr_filter_zero_iqr(spark):
    kept = cleaning.iqr_filter(values_df(spark, [5, 5, 5, 5, 6]), "aqi")
    assert sorted(r.aqi for r in kept.collect()) == [5, 5, 5, 5]


def test_cascade_is_sequential(spark):
    pairs = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 9), (100, 50)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "aqi double, pm25 double")
    keep, rounds = cleaning.outlier_rounds(df, ["aqi", "pm25"])
    kept = sorted(r.aqi for r in df.where(keep).collect())
    assert kept == [1, 2, 3, 4]
    assert [r.rows_in for r in rounds] == [6, 5] and rounds[-1].rows_out == 4
    at_once = df
    for c in ["aqi", "pm25"]:
        b = cleaning.iqr_bounds(df, [c]).first()
        at_once = at_once.where(F.col(c).between(b.lower, b.upper))
    assert at_once.count() == 5


def test_drop_incomplete_drops_null_and_nan(spark):
    rows = [reading(1), reading(2, aqi=float("nan")), reading(3, pm10=None), reading(4, grade=""),
            reading(5, grade=None)]
    got = sorted(r.reading_id for r in cleaning.drop_incomplete(readings_df(spark, rows)).collect())
    assert got == [1, 4]


def test_clean_readings_derives_and_keeps_unknown_grade(spark):
    rows = [reading(i, obs_date=f"2020/{1 + i % 12}/{1 + i % 28}", aqi=50.0 + i % 7,
                    grade="良" if i % 5 else "无") for i in range(40)]
    rows.append(reading(99, obs_date="2019-02-30"))
    cleaned = cleaning.clean_readings(readings_df(spark, rows))
    got = {r.reading_id: r for r in cleaned.collect()}
    assert 99 not in got
    assert got[0].score is None and got[1].score == 80
    assert got[2].month == 3 and got[2].season == "春季" and got[2].year == 2020
    assert cleaned.columns[-4:] == ["score", "year", "month", "season"]


def test_cleaning_audit_never_increases(spark):
    rows = [reading(i, aqi=float(i)) for i in range(20)] + [reading(100, aqi=1000.0),
                                                              reading(101, so2=None)]
    audit = {r.stage: r.rows for r in cleaning.cleaning_audit(readings_df(spark, rows)).collect()}
    assert audit["loaded"] == 22 and audit["complete"] == 21 and audit["cleaned"] == 20


def test_empty_input_gives_empty_output(spark):
    empty = readings_df(spark, [])
    assert cleaning.clean_readings(empty).count() == 0
    audit = {r.stage: r.rows for r in cleaning.cleaning_audit(empty).collect()}
    assert audit == {"loaded": 0, "complete": 0, "cleaned": 0}
    funnel = cleaning.iqr_cascade(cleaning.complete_readings(empty)).collect()
    assert all(r.rows_out == 0 and r.q1 is None for r in funnel)


def test_null_profile_counts_nan_not_tokens(spark):
    rows = [reading(1, aqi=float("nan"), grade="#N/A"), reading(2, aqi=None, city=""),
            reading(3)]
    prof = {r.column_name: r.missing for r in cleaning.null_profile(readings_df(spark, rows)).collect()}
    assert prof["aqi"] == 2 and prof["grade"] == 0 and prof["city"] == 0 and len(prof) == 14


@pytest.mark.parametrize("parts", [1, 5])
def test_cleaning_ignores_partitioning(spark, small_tables, parts):
    from airscore.sources.tables import read_readings
    base = read_readings(spark, small_tables)
    expected = sorted(r.reading_id for r in cleaning.clean_readings(base).collect())
    got = sorted(r.reading_id for r in cleaning.clean_readings(base.repartition(parts)).collect())
    assert got == expected
