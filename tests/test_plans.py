"""Physical plans: pushdown, no Python in the SQL paths, bounded per-city top rows."""

from __future__ import annotations

import pytest

from airscore.operators import cleaning, reports
from airscore.sources.tables import read_readings


@pytest.fixture()
def full_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def formatted(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_cleaned_scan_pushes_filters_and_has_no_python(spark, small_tables, full_plans, capsys):
    cleaned = cleaning.clean_readings(read_readings(spark, small_tables))
    text = formatted(cleaned, capsys)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(source_file)" in pushed
    assert "GreaterThanOrEqual(aqi," in pushed and "LessThanOrEqual(o3," in pushed
    assert "Exchange" not in text and "Python" not in text


def test_report_aggregates_map_side_without_python(spark, small_tables, full_plans, capsys):
    cleaned = cleaning.clean_readings(read_readings(spark, small_tables))
    text = formatted(reports.city_stats(cleaned), capsys)
    assert "partial_percentile" in text and "partial_avg" in text
    assert "Python" not in text


def test_recent_trend_limits_rows_before_the_shuffle(spark, small_tables, full_plans, capsys):
    cleaned = cleaning.clean_readings(read_readings(spark, small_tables))
    text = formatted(reports.recent_trend(cleaned), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text
