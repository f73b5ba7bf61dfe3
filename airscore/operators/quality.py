"""Data-quality operators over landed readings: copies, restatements, rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airscore.functions.dates import parse_obs_date
from airscore.schema import GRADE_SCORES, MEASURES

# Leading or trailing white space, Unicode-aware so the ideographic space counts.
PADDING = r"(?U)^\s+|\s+$"


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Each delivered row once: rows sharing a reading id are identical copies.

    Restatements (same station and day, another reading id) are all kept.
    """
    return readings.dropDuplicates(["reading_id"])


def current_readings(readings: DataFrame) -> DataFrame:
    """The newest version of each station and day, with its number of versions.

    Rows with an invalid day are left out; copies count once. The winner has
    the latest ``loaded_at``, then the larger reading id. Copies collapse in
    a map-side aggregation on (station, day, id) before anything moves, so
    even a reading delivered a great many times sends one row per task; the
    second aggregation sees one row per version.
    """
    typed = (readings.withColumn("obs_date", parse_obs_date("obs_date"))
                     .where(F.col("obs_date").isNotNull())
                     .select("station", "obs_date", "reading_id", "city", "loaded_at"))
    versions = typed.groupBy("station", "obs_date", "reading_id").agg(
        F.first("city").alias("city"), F.first("loaded_at").alias("loaded_at"))
    best = F.max(F.struct("loaded_at", "reading_id", "city")).alias("best")
    return (versions.groupBy("station", "obs_date")
                    .agg(best, F.count(F.lit(1)).alias("versions"))
                    .select("station", "obs_date", "best.reading_id", "best.city",
                            "best.loaded_at", "versions"))


def rule_reasons(readings: DataFrame):
    """Array column of the broken input rules of a landed row, sorted, each once."""
    missing = F.col("grade").isNull()
    negative = F.lit(False)
    for m in MEASURES:
        missing = missing | F.col(m).isNull() | F.isnan(F.col(m))
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    known = F.col("grade").isin(*[w for w, _ in GRADE_SCORES])
    checks = [
        ("bad_date", parse_obs_date("obs_date").isNull()),
        ("missing_value", missing),
        ("negative_value", negative),
        ("padded_city", F.regexp_replace("city", PADDING, "") != F.col("city")),
        ("unknown_grade", F.col("grade").isNotNull() & ~known),
    ]
    flags = [F.when(cond, F.lit(name)) for name, cond in sorted(checks)]
    return F.array_compact(F.array(*flags))


def validate_readings(readings: DataFrame) -> DataFrame:
    """Readings that break an input rule, with every rule each one breaks.

    Rules: ``missing_value`` (grade or a measure null or NaN), ``bad_date``,
    ``unknown_grade`` (not one of the six words, exactly), ``negative_value``
    (a measure below 0) and ``padded_city`` (leading or trailing white space).
    Failing rows are found before copies are removed, so only they shuffle.
    """
    flagged = readings.select("reading_id", rule_reasons(readings).alias("reasons"))
    return flagged.where(F.size("reasons") > 0).dropDuplicates(["reading_id"])


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """Full failing rows with their reasons, for the quarantine table."""
    flagged = readings.withColumn("reasons", rule_reasons(readings))
    return flagged.where(F.size("reasons") > 0).dropDuplicates(["reading_id"])


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station: first and last valid day, days with a reading, and the missing days between.

    A day counts once however many versions or copies it has. The city is
    the station's most frequent trimmed spelling (ties by text). Two
    aggregations: (station, day) collapses versions map-side, then station.
    """
    days = (readings.withColumn("day", parse_obs_date("obs_date"))
                    .where(F.col("day").isNotNull())
                    .withColumn("city_name", F.regexp_replace("city", PADDING, ""))
                    .groupBy("station", "day", "city_name").agg(F.count(F.lit(1)).alias("n")))
    per_city = days.groupBy("station", "city_name").agg(F.sum("n").alias("n"))
    city = per_city.groupBy("station").agg(
        F.max(F.struct("n", F.col("city_name"))).getField("city_name").alias("city"))
    span = days.groupBy("station").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_with_reading"))
    out = span.join(city, "station")
    total = (F.datediff("last_day", "first_day") + 1).cast("bigint")
    return out.select("station", "city", "first_day", "last_day", "days_with_reading",
                      (total - F.col("days_with_reading")).alias("missing_days"),
                      (F.col("days_with_reading") / total).alias("coverage"))


def city_spelling_variants(readings: DataFrame) -> DataFrame:
    """Per trimmed city name: its delivered spellings with their row counts.

    Copies count once. Only names delivered under more than one spelling or
    with padding are listed, so the result is the set of names to repair.
    """
    counts = (readings.dropDuplicates(["reading_id"])
                      .groupBy("city").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("name", F.regexp_replace("city", PADDING, "")))
    grouped = counts.groupBy("name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("readings"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("city", "n")))).alias("variants"))
    return grouped.where((F.col("spellings") > 1) | F.exists(
        F.map_keys("variants"), lambda k: k != F.col("name"))).select(
        F.col("name").alias("city"), "spellings", "readings", "variants")


def restatement_drift(readings: DataFrame) -> DataFrame:
    """Station-days delivered in more than one version: first against newest.

    Versions are distinct reading ids of a valid day, ordered by
    ``loaded_at`` then reading id. For each restated station and day: the
    number of versions, both versions' AQI and grade, the AQI change, whether
    the grade changed, and how many days after the first the newest landed.
    Copies collapse map-side before the version aggregate.
    """
    typed = (readings.withColumn("obs_date", parse_obs_date("obs_date"))
                     .where(F.col("obs_date").isNotNull())
                     .select("station", "obs_date", "reading_id", "city", "grade", "aqi",
                             "loaded_at"))
    versions = typed.groupBy("station", "obs_date", "reading_id").agg(
        F.first("city").alias("city"), F.first("grade").alias("grade"),
        F.first("aqi").alias("aqi"), F.first("loaded_at").alias("loaded_at"))
    key = F.struct("loaded_at", "reading_id", "city", "grade", "aqi")
    per_day = versions.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("versions"), F.min(key).alias("first"), F.max(key).alias("newest"))
    return (per_day.where(F.col("versions") > 1)
                   .select("station", "obs_date", F.col("newest.city").alias("city"), "versions",
                           F.col("first.aqi").alias("first_aqi"),
                           F.col("newest.aqi").alias("newest_aqi"),
                           (F.col("newest.aqi") - F.col("first.aqi")).alias("aqi_change"),
                           F.col("first.grade").alias("first_grade"),
                           F.col("newest.grade").alias("newest_grade"),
                           (~F.col("first.grade").eqNullSafe(F.col("newest.grade")))
                           .alias("grade_changed"),
                           (_utc_day("newest.loaded_at") - _utc_day("first.loaded_at"))
                           .cast("int").alias("delay_days")))


def _utc_day(ts: str):
    """Days since 1970-01-01 in UTC, whatever the session time zone."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400))


EPISODE_AQI = 200.0
EPISODE_MIN_DAYS = 2


def pollution_episodes(readings: DataFrame, threshold: float = EPISODE_AQI,
                       min_days: int = EPISODE_MIN_DAYS) -> DataFrame:
    """Runs of consecutive days on which a station's newest reading has AQI above ``threshold``.

    The newest version of each station and day is taken first (one row per
    day, however often it was restated or copied), so each station's window
    holds at most one row per calendar day. Consecutive polluted days share
    ``day number - row number``; each run of at least ``min_days`` days is
    one episode with its start, end, length, peak and mean AQI.
    """
    typed = (readings.withColumn("day", parse_obs_date("obs_date"))
                     .where(F.col("day").isNotNull())
                     .groupBy("station", "day")
                     .agg(F.max(F.struct("loaded_at", "reading_id", "city", "aqi")).alias("v")))
    # NaN orders above every number in Spark, so it is excluded explicitly.
    polluted = typed.where((F.col("v.aqi") > F.lit(threshold)) & ~F.isnan("v.aqi")).select(
        "station", "day", F.col("v.city").alias("city"), F.col("v.aqi").alias("aqi"))
    w = Window.partitionBy("station").orderBy("day")
    runs = polluted.withColumn("run", F.unix_date("day") - F.row_number().over(w))
    episodes = runs.groupBy("station", "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).alias("days"), F.max("aqi").alias("peak_aqi"),
        F.avg("aqi").alias("mean_aqi"),
        F.max(F.struct("day", "city")).getField("city").alias("city"))
    return episodes.where(F.col("days") >= min_days).select(
        "station", "city", "start_day", "end_day", "days", "peak_aqi", "mean_aqi")


def exceedance_days(readings: DataFrame) -> DataFrame:
    """Per city and year: station-days whose newest reading has AQI above 100 and above 200.

    Each station-day counts once (its newest version; NaN and null AQI count
    as neither). The worst station has the most days above 100, ties going
    to the larger station code. The city is the text of each day's newest
    version. Three aggregations, each combined map-side.
    """
    newest = (readings.withColumn("day", parse_obs_date("obs_date"))
                      .where(F.col("day").isNotNull())
                      .groupBy("station", "day")
                      .agg(F.max(F.struct("loaded_at", "reading_id", "city", "aqi")).alias("v")))
    aqi = F.col("v.aqi")
    valid = aqi.isNotNull() & ~F.isnan(aqi)
    per_station = newest.groupBy(F.col("v.city").alias("city"),
                                 F.year("day").cast("int").alias("year"), "station").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(valid & (aqi > 100)).alias("over_100"),
        F.count_if(valid & (aqi > 200)).alias("over_200"))
    return per_station.groupBy("city", "year").agg(
        F.sum("days").alias("station_days"), F.sum("over_100").alias("days_over_100"),
        F.sum("over_200").alias("days_over_200"),
        F.max(F.struct("over_100", "station")).getField("station").alias("worst_station"))
