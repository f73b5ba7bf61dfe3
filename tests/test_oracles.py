"""Each job against its DuckDB statement on the smallest table folder."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import pytest

from airscore.ml import bundles_sql
from airscore.operators import assessment_sql, cleaning_sql, feed_sql, quality_sql, reports_sql, series_sql
from airscore.plans import feeds, models, readings, streams
from airscore.streaming import readings_sql

CASES = {
    "clean_readings": (readings.cleaned_readings, cleaning_sql.CLEAN_READINGS_SQL),
    "drop_incomplete": (readings.drop_incomplete_readings, cleaning_sql.DROP_INCOMPLETE_SQL),
    "grade_score": (readings.grade_scores, cleaning_sql.GRADE_SCORE_SQL),
    "parse_date": (readings.parsed_dates, cleaning_sql.PARSE_DATE_SQL),
    "date_parts": (readings.reading_date_parts, cleaning_sql.DATE_PARTS_SQL),
    "season": (readings.reading_seasons, cleaning_sql.SEASON_OF_READING_SQL),
    "iqr_bounds": (readings.complete_iqr_bounds, cleaning_sql.IQR_BOUNDS_SQL),
    "iqr_filter": (readings.aqi_iqr_filter, cleaning_sql.IQR_FILTER_SQL),
    "iqr_cascade": (readings.outlier_funnel, cleaning_sql.IQR_CASCADE_SQL),
    "cleaning_audit": (readings.cleaning_counts, cleaning_sql.CLEANING_AUDIT_SQL),
    "null_profile": (readings.missing_value_profile, cleaning_sql.NULL_PROFILE_SQL),
    "dedupe": (readings.deduplicated_readings, quality_sql.DEDUPE_READINGS_SQL),
    "current": (readings.newest_versions, quality_sql.CURRENT_READINGS_SQL),
    "validate": (readings.rule_violations, quality_sql.VALIDATE_READINGS_SQL),
    "city_filter": (readings.chosen_city_readings, reports_sql.CITY_FILTER_SQL),
    "city_stats": (readings.city_statistics, reports_sql.CITY_STATS_SQL),
    "distinct_cities": (readings.city_list, reports_sql.DISTINCT_CITIES_SQL),
    "city_kpis": (readings.city_headline_means, reports_sql.CITY_KPIS_SQL),
    "good_rate": (readings.city_good_rates, reports_sql.GOOD_RATE_SQL),
    "grade_counts": (readings.city_grade_counts, reports_sql.GRADE_COUNTS_SQL),
    "grade_distribution": (readings.city_grade_distribution, reports_sql.GRADE_DISTRIBUTION_SQL),
    "pollutant_profile": (readings.city_pollutant_profile, reports_sql.POLLUTANT_PROFILE_SQL),
    "monthly_score": (readings.city_monthly_score, reports_sql.MONTHLY_SCORE_SQL),
    "recent_trend": (readings.city_recent_trend, reports_sql.RECENT_TREND_SQL),
    "latest_reading": (readings.city_latest_reading, reports_sql.LATEST_READING_SQL),
    "city_year": (readings.city_year_report, reports_sql.CITY_YEAR_SUMMARY_SQL),
    "season_summary": (readings.city_season_report, reports_sql.SEASON_SUMMARY_SQL),
    "dashboard": (readings.dashboard_numbers, reports_sql.CITY_DASHBOARD_SQL),
    "score_level": (readings.forest_standin_levels, assessment_sql.SCORE_LEVEL_SQL),
    "clamped_level": (readings.network_standin_levels, assessment_sql.CLAMPED_LEVEL_SQL),
    "blend": (readings.standin_blend, assessment_sql.ENSEMBLE_BLEND_SQL),
    "level_lookup": (readings.standin_level_labels, assessment_sql.LEVEL_LOOKUP_SQL),
    "assessment": (readings.standin_city_assessment, assessment_sql.CITY_ASSESSMENT_STANDIN_SQL),
    "feed_headers": (feeds.normalised_headers, feed_sql.FEED_HEADERS_SQL),
    "bundle_choice": (lambda s, d: models.bundle_choice(s, d, train_missing=False),
                      bundles_sql.GET_OR_TRAIN_SQL),
    "stream_city_kpis": (streams.streamed_city_kpis, readings_sql.STREAM_CITY_KPIS_SQL),
    "stream_late": (streams.streamed_late_grade_counts, readings_sql.STREAM_LATE_GRADE_COUNTS_SQL),
    "stream_latest": (streams.streamed_latest_station_reading,
                      readings_sql.STREAM_LATEST_STATION_READING_SQL),
    "stream_episodes": (streams.streamed_pollution_episodes, readings_sql.STREAM_POLLUTION_EPISODES_SQL),
    "station_coverage": (readings.station_days_covered, quality_sql.STATION_COVERAGE_SQL),
    "city_spellings": (readings.city_spellings, quality_sql.CITY_SPELLING_VARIANTS_SQL),
    "restatement_drift": (readings.restated_readings, quality_sql.RESTATEMENT_DRIFT_SQL),
    "pollution_episodes": (readings.station_pollution_episodes,
                           quality_sql.POLLUTION_EPISODES_SQL),
    "exceedance_days": (readings.city_exceedance_days, quality_sql.EXCEEDANCE_DAYS_SQL),
    "city_episodes": (readings.city_episodes, series_sql.CITY_POLLUTION_EPISODES_SQL),
    "rolling_exceedance": (readings.past_year_exceedance, series_sql.ROLLING_EXCEEDANCE_SQL),
    "subtotals": (readings.air_quality_drill_down, series_sql.AIR_QUALITY_SUBTOTALS_SQL),
    "staleness": (readings.saved_model_staleness, series_sql.SAVED_MODEL_STALENESS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(v):
    if isinstance(v, float):
        return (1, round(v, 6), "")
    if isinstance(v, tuple):
        return (2, 0.0, repr(tuple(_key(x) for x in v)))
    return (0, 0.0, repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list, want: list) -> bool:
    """Equal multisets of rows, floats equal within a relative 1e-9."""
    if len(got) != len(want):
        return False
    def order(row):
        return tuple(_key(x) for x in row)

    return all(_close(a, b) for a, b in zip(sorted(got, key=order), sorted(want, key=order)))


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("aq_readings", "feed_lines", "saved_models"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_tables}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_tables, duck, name):
    job, sql = CASES[name]
    df = job(spark, small_tables)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    cur = duck.execute(sql)
    cols = [d[0] for d in cur.description]
    want = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    assert list(df.columns) == cols
    assert same_rows(got, want)
