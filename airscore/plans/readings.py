"""Jobs over the landed readings: cleaning, quality checks and per-city reports."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airscore.functions.dates import parse_obs_date, season_of_month
from airscore.functions.grades import grade_score
from airscore.operators import assessment, cleaning, comparisons, history, quality, reports, series
from airscore.schema import CLEANED_COLUMNS
from airscore.session import path_exists, work_path
from airscore.sources.tables import read_readings, read_saved_models


# Revision of the cleaning rules; a change starts fresh cleaned tables.
CLEANING_REVISION = 1

_ROUNDS_MEMO: dict[tuple, list] = {}


def input_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total size and latest modification time of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    size = latest = 0
    while files.hasNext():
        st = files.next()
        size += st.getLen()
        latest = max(latest, st.getModificationTime())
    return size, latest


def _cleaned_location(spark: SparkSession, tables_dir: str) -> tuple[str, tuple]:
    readings_path = f"{tables_dir.rstrip('/')}/aq_readings.parquet"
    version = input_version(spark, readings_path)
    key = hashlib.md5(f"{readings_path}|{version}|{CLEANING_REVISION}".encode()).hexdigest()[:16]
    return work_path(spark, "cleaned", key), (readings_path, version)


def _rounds_to_json(rounds: list[cleaning.OutlierRound]) -> str:
    return json.dumps([r.__dict__ for r in rounds])


def _rounds_from_json(text: str) -> list[cleaning.OutlierRound]:
    return [cleaning.OutlierRound(**d) for d in json.loads(text)]


def cleaning_result(spark: SparkSession, tables_dir: str) -> cleaning.CleaningResult:
    """Cleaning of a table folder, materialised once per version of the readings.

    The first call runs the cleaning, writes the cleaned rows and the
    outlier rounds under the shared folder, and returns the written table;
    later calls for the same input version read them back. Reports then scan
    a typed table instead of re-parsing the landed rows, and the cleaning
    plan's lineage ends at the written table.
    """
    target, key = _cleaned_location(spark, tables_dir)
    rounds_path = target + "-rounds"
    rounds = _ROUNDS_MEMO.get(key)
    if rounds is None and path_exists(spark, f"{target}/_SUCCESS") and path_exists(
            spark, f"{rounds_path}/_SUCCESS"):
        rounds = _rounds_from_json(spark.read.text(rounds_path).first()["value"])
    if rounds is None or not path_exists(spark, f"{target}/_SUCCESS"):
        result = cleaning.clean(read_readings(spark, tables_dir), rounds=rounds)
        rounds = result.rounds
        out = result.cleaned
        parallelism = spark.sparkContext.defaultParallelism
        if out.rdd.getNumPartitions() < parallelism:
            out = out.repartition(parallelism)
        out.write.mode("overwrite").parquet(target)
        spark.createDataFrame([(_rounds_to_json(rounds),)], "value string").coalesce(1) \
             .write.mode("overwrite").text(rounds_path)
    _ROUNDS_MEMO[key] = rounds
    cleaned = spark.read.parquet(target).select(*CLEANED_COLUMNS)
    return cleaning.CleaningResult(cleaned, rounds, cleaning.keep_condition(rounds))


def cleaned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings of a table folder."""
    return cleaning_result(spark, tables_dir).cleaned


def drop_incomplete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with a value in every column."""
    return cleaning.drop_incomplete(read_readings(spark, tables_dir))


def grade_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's grade and its livability score."""
    return read_readings(spark, tables_dir).select(
        "reading_id", "grade", grade_score("grade").alias("score"))


def parsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's day text, parsed day and validity."""
    return cleaning.readings_with_parsed_date(read_readings(spark, tables_dir))


def reading_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of each landed row's day; null for an invalid day."""
    d = parse_obs_date("obs_date")
    return read_readings(spark, tables_dir).select(
        "reading_id", F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))


def reading_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and season of each landed row; null for an invalid day."""
    m = F.month(parse_obs_date("obs_date")).cast("int")
    return read_readings(spark, tables_dir).select(
        "reading_id", m.alias("month"), season_of_month(m).alias("season"))


def complete_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and fences of each measure over the complete rows."""
    return cleaning.iqr_bounds(cleaning.complete_readings(read_readings(spark, tables_dir)))


def aqi_iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows whose AQI lies within its own fences."""
    base = cleaning.complete_readings(read_readings(spark, tables_dir))
    return cleaning.iqr_filter(base, "aqi").select("reading_id", "city", "station",
                                                   "obs_date", "aqi")


def outlier_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven exact outlier rounds as a funnel."""
    return cleaning.funnel_frame(spark, cleaning_result(spark, tables_dir).rounds)


def approximate_outlier_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven outlier rounds with approximate quartiles (rank error under 0.01)."""
    base = cleaning.complete_readings(read_readings(spark, tables_dir))
    return cleaning.iqr_cascade(base, approximate=True, accuracy=1000)


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts as loaded, complete and cleaned."""
    return cleaning.cleaning_audit(read_readings(spark, tables_dir),
                                   cleaning_result(spark, tables_dir))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the landed readings."""
    return cleaning.null_profile(read_readings(spark, tables_dir))


def deduplicated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings with repeated deliveries removed."""
    return quality.dedupe_readings(read_readings(spark, tables_dir))


def newest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each station and day, with the number of versions."""
    return quality.current_readings(read_readings(spark, tables_dir))


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings breaking input rules, with the rules each breaks.

    The failing rows themselves, with their reasons, replace the quarantine
    table under the shared folder; the returned table is read back from it.
    """
    key = hashlib.md5(f"{tables_dir}|quarantine".encode()).hexdigest()[:12]
    target = work_path(spark, "quarantine", key)
    quality.quarantine_readings(read_readings(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("reading_id", "reasons")


def chosen_city_readings(spark: SparkSession, tables_dir: str,
                         cities: tuple[str, ...] = ("澄川市",)) -> DataFrame:
    """Cleaned rows of the chosen cities."""
    return reports.city_filter(cleaned_readings(spark, tables_dir), cities)


def city_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city AQI, PM2.5 and score statistics of the cleaned rows."""
    return reports.city_stats(cleaned_readings(spark, tables_dir))


def city_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities present in the cleaned rows, with their row counts."""
    return reports.distinct_cities(cleaned_readings(spark, tables_dir))


def city_headline_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline means per city."""
    return reports.city_kpis(cleaned_readings(spark, tables_dir))


def city_good_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of excellent or good rows per city."""
    return reports.good_rate(cleaned_readings(spark, tables_dir))


def city_grade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade text counts per city, ranked."""
    return reports.grade_counts(cleaned_readings(spark, tables_dir))


def city_grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of the six known grades per city."""
    return reports.grade_distribution(cleaned_readings(spark, tables_dir))


def city_pollutant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pollutant means relative to their limits per city."""
    return reports.pollutant_profile(cleaned_readings(spark, tables_dir))


def city_monthly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per city and month of the year."""
    return reports.monthly_score(cleaned_readings(spark, tables_dir))


def city_recent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's last 30 cleaned rows."""
    return reports.recent_trend(cleaned_readings(spark, tables_dir))


def city_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of each city's latest cleaned row."""
    return reports.latest_reading(cleaned_readings(spark, tables_dir))


def city_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-by-year air quality per city."""
    return reports.city_year_summary(cleaned_readings(spark, tables_dir))


def city_season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and season means."""
    return reports.season_summary(cleaned_readings(spark, tables_dir))


def dashboard_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's headline numbers for every city."""
    return reports.city_dashboard(cleaned_readings(spark, tables_dir))


def forest_standin_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in forest score level of every cleaned row."""
    return assessment.score_levels(cleaned_readings(spark, tables_dir))


def network_standin_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clamped stand-in network score level of every cleaned row."""
    return assessment.clamped_levels(cleaned_readings(spark, tables_dir))


def standin_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in levels and their blend for every cleaned row."""
    return assessment.ensemble_blend(cleaned_readings(spark, tables_dir))


def standin_level_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level attributes of every cleaned row's stand-in forest level."""
    return assessment.level_lookup(cleaned_readings(spark, tables_dir))


def standin_city_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city verdicts with stand-in model scores."""
    return assessment.city_assessment_standin(cleaned_readings(spark, tables_dir))


def standin_analysis_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One language-model prompt per city, with stand-in predicted grades."""
    cleaned = cleaned_readings(spark, tables_dir)
    return assessment.analysis_prompts(cleaned, assessment.city_assessment_standin(cleaned))


def approximate_city_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city approximate AQI and PM2.5 medians with rank error under 0.01."""
    return reports.approx_city_medians(cleaned_readings(spark, tables_dir))


def station_days_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: span of valid days, days with a reading and missing days."""
    return quality.station_coverage(read_readings(spark, tables_dir))


def city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities delivered under padded or several spellings, with row counts per spelling."""
    return quality.city_spelling_variants(read_readings(spark, tables_dir))


def restated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restated station-days: first against newest version."""
    return quality.restatement_drift(read_readings(spark, tables_dir))


def station_pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more consecutive days with AQI above 200, per station."""
    return quality.pollution_episodes(read_readings(spark, tables_dir))


def city_exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and year, station-days above AQI 100 and 200, with the worst station."""
    return quality.exceedance_days(read_readings(spark, tables_dir))


def ranked_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities of each year ranked by livability score and by days above AQI 100."""
    return comparisons.city_ranking(read_readings(spark, tables_dir), cleaned_readings(spark, tables_dir))


def yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's change from year to year over the same stations and calendar days."""
    return comparisons.like_for_like_change(read_readings(spark, tables_dir))


def leading_pollutants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's main pollutant per season."""
    return comparisons.main_pollutants(read_readings(spark, tables_dir))


def air_quality_drill_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air quality by city, season and year with all subtotals."""
    return reports.air_quality_subtotals(cleaned_readings(spark, tables_dir))


def city_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's spells of days with AQI above 150, over all its stations."""
    return series.city_pollution_episodes(read_readings(spark, tables_dir))


def past_year_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every day, how many of the past 365 days had polluted air in a city."""
    return series.rolling_exceedance(read_readings(spark, tables_dir))


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's complete daily series, gaps of up to three days interpolated."""
    return series.gap_filled_readings(read_readings(spark, tables_dir))


def versions_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each station's day with the time during which it was the newest."""
    return history.reading_history(read_readings(spark, tables_dir))


def saved_model_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known when each saved model was made, and what changed since."""
    return history.model_staleness(read_readings(spark, tables_dir), read_saved_models(spark, tables_dir))
