"""Per-city reports on small hand-built inputs."""

from __future__ import annotations

from datetime import date, timedelta

from airscore.operators import cleaning, reports
from conftest import reading, readings_df


def cleaned_of(spark, rows):
    return cleaning.with_derived_columns(cleaning.complete_readings(readings_df(spark, rows)))


def test_good_rate_counts_unknown_in_denominator(spark):
    rows = [reading(i, grade=g) for i, g in enumerate(["优", "良", "轻度污染", "无"])]
    got = reports.good_rate(cleaned_of(spark, rows)).first()
    assert got.good_rate == 50.0


def test_grade_distribution_zero_fill_and_shares(spark):
    rows = [reading(i, grade=g) for i, g in enumerate(["优", "良", "轻度污染", "无"])]
    dist = reports.grade_distribution(cleaned_of(spark, rows)).collect()
    by_level = sorted(dist, key=lambda r: -r.level)
    assert [r.grade for r in by_level] == ["优", "良", "轻度污染", "中度污染", "重度污染", "严重污染"]
    assert [r.readings for r in by_level] == [1, 1, 1, 0, 0, 0]
    assert all(abs(r.share - 1 / 3) < 1e-12 for r in by_level[:3])


def test_grade_distribution_null_share_without_known_grades(spark):
    dist = reports.grade_distribution(cleaned_of(spark, [reading(1, grade="无")])).collect()
    assert len(dist) == 6 and all(r.share is None for r in dist)


def test_pollutant_profile_caps_after_averaging(spark):
    rows = [reading(1, pm25=0.0, so2=60.0), reading(2, pm25=120.0, so2=80.0)]
    prof = {r.pollutant: r.ratio for r in reports.pollutant_profile(cleaned_of(spark, rows)).collect()}
    assert prof["pm25"] == 0.8 and prof["so2"] == 1.0


def test_monthly_score_pools_years(spark):
    rows = [reading(1, obs_date="2020-01-10", grade="优"), reading(2, obs_date="2021-01-10", grade="轻度污染")]
    got = reports.monthly_score(cleaned_of(spark, rows)).collect()
    assert [(r.month, r.score_mean) for r in got] == [(1, 80.0)]


def test_recent_trend_keeps_last_thirty_rows(spark):
    start = date(2020, 1, 1)
    rows = [reading(i, obs_date=(start + timedelta(weeks=i)).isoformat()) for i in range(35)]
    trend = sorted(reports.recent_trend(cleaned_of(spark, rows)).collect(), key=lambda r: r.position)
    assert [r.position for r in trend] == list(range(1, 31))
    assert [r.reading_id for r in trend] == list(range(5, 35))


def test_latest_reading_ties_go_to_larger_id(spark):
    rows = [reading(7, obs_date="2020-05-01"), reading(9, obs_date="2020-05-01", pm25=11.0),
            reading(3, obs_date="2020-04-30")]
    got = reports.latest_reading(cleaned_of(spark, rows)).first()
    assert got.reading_id == 9 and got.pm25 == 11.0


def test_grade_counts_rank_ties_by_text(spark):
    rows = [reading(i, grade=g) for i, g in enumerate(["良", "优", "良", "优", " 优"])]
    got = {r.grade: r.rank for r in reports.grade_counts(cleaned_of(spark, rows)).collect()}
    assert got == {"优": 1, "良": 2, " 优": 3}


def test_city_text_compared_exactly(spark):
    # A padded spelling of a made-up city name is its own city.
    rows = [reading(1, city="测试市"), reading(2, city="测试市 ")]
    assert reports.distinct_cities(cleaned_of(spark, rows)).count() == 2


def test_city_stats_medians_and_null_scores(spark):
    rows = [reading(i, aqi=float(a), grade="无") for i, a in enumerate([10, 20, 30, 40])]
    got = reports.city_stats(cleaned_of(spark, rows)).first()
    assert got.aqi_median == 25.0 and got.aqi_mean == 25.0 and got.score_mean is None


def test_city_dashboard_matches_single_reports(spark, small_tables):
    from airscore.sources.tables import read_readings
    cleaned = cleaning.clean_readings(read_readings(spark, small_tables)).cache()
    dash = {r.city: r for r in reports.city_dashboard(cleaned).collect()}
    kpis = {r.city: r for r in reports.city_kpis(cleaned).collect()}
    rates = {r.city: r.good_rate for r in reports.good_rate(cleaned).collect()}
    assert dash.keys() == kpis.keys()
    for city, row in dash.items():
        assert row.aqi_mean == kpis[city].aqi_mean and row.good_rate == rates[city]
        assert sum(row.grade_counts.values()) == row.readings


def test_approx_medians_within_rank_error(spark, small_tables):
    from airscore.sources.tables import read_readings
    cleaned = cleaning.clean_readings(read_readings(spark, small_tables)).cache()
    values = {}
    for r in cleaned.select("city", "aqi").collect():
        values.setdefault(r.city, []).append(r.aqi)
    for r in reports.approx_city_medians(cleaned).collect():
        vals = sorted(values[r.city])
        n = len(vals)
        assert r.readings == n
        allowed = max(1, 0.01 * n)
        middle = 0.5 * (n - 1)
        ranks = [i for i, v in enumerate(vals) if v == r.aqi_median]
        assert ranks and min(abs(i - middle) for i in ranks) <= allowed + 0.5


def test_subtotals_repeat_counts_instead_of_readings(spark):
    rows = [("甲", "冬", 2020, "1A", 50.0, 80), ("甲", "冬", 2020, "1B", 50.0, None), ("甲", "夏", 2020, "1A", 90.0, 60),
            ("乙", "夏", 2021, "2A", 20.0, None)]
    found = reports.air_quality_subtotals(
        spark.createDataFrame(rows, "city string, season string, year int, station string, aqi double, score int"))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert all("Aggregate" in after for line, after in zip(plan, plan[1:], strict=False) if "Expand" in line)
    figures = {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}
    assert figures[None, None, None] == (4, 3, 52.5, 50.0, 70.0)
    assert figures["甲", None, 2020] == (3, 2, 190 / 3, 50.0, 70.0)
    assert figures["乙", None, None] == (1, 1, 20.0, 20.0, None)
