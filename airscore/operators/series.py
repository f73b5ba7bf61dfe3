"""Days in a row: a city's polluted spells, its past year on every day, and stations' gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airscore.operators.comparisons import by_station, known, newest_days
from airscore.schema import MEASURES


def city_pollution_episodes(readings: DataFrame, limit: float = 150.0) -> DataFrame:
    """Spells of polluted air in each city, over the newest version of each station's day.

    A station's run is two or more consecutive days with AQI above ``limit``.
    Runs of a city that overlap or follow one another without a free day
    between are one episode. Runs are few against readings, so merging them
    city by city stays cheap also where one city has most of the stations.
    """
    bad = newest_days(readings).where(known("aqi") & (F.col("aqi") > limit))
    place = F.row_number().over(Window.partitionBy("city", "station").orderBy("day"))
    # Within a run, the day less its place stays the same.
    runs = (bad.withColumn("run", F.date_sub("day", place)).groupBy("city", "station", "run")
            .agg(F.min("day").alias("first"), F.max("day").alias("last"), F.max("aqi").alias("peak"))
            .where("first < last"))
    by_start = Window.partitionBy("city").orderBy("first", "last", "station")
    free_before = F.col("first") > F.date_add(F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), 1)
    episodes = runs.withColumn("starts", F.coalesce(free_before.cast("int"), F.lit(1))).withColumn(
        "episode", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return episodes.groupBy("city", "episode").agg(
        F.min("first").alias("start_date"), F.max("last").alias("end_date"),
        F.count_distinct("station").alias("stations"), F.max("peak").alias("peak_aqi")).select(
        "city", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).cast("long").alias("days"),
        "stations", "peak_aqi")


def rolling_exceedance(readings: DataFrame, days: int = 365) -> DataFrame:
    """On every day a city has readings, how many of the past ``days`` days had polluted air.

    The period is counted in calendar days, that day included, however many of them have readings.
    """
    worst = newest_days(readings).where(known("aqi")).groupBy("city", F.col("day").alias("obs_date")).agg(
        F.max("aqi").alias("aqi"))
    past = Window.partitionBy("city").orderBy(F.unix_date("obs_date")).rangeBetween(1 - days, 0)
    return worst.select("city", "obs_date", F.count("*").over(past).alias("days_observed"),
                        *[F.count_if(F.col("aqi") > limit).over(past).alias(f"days_over_{limit}") for limit in (100, 200)])


def gap_filled_readings(readings: DataFrame, longest_gap: int = 3) -> DataFrame:
    """Every calendar day of each station from its first to its last, short gaps interpolated.

    Each measure is filled on its own: up to ``longest_gap`` days without a
    usable value (null, NaN and negative ones are not) lie on the line between
    the values around them. ``filled`` names the measures filled that day.
    """
    by_day = Window.partitionBy("station").orderBy("day")
    days = newest_days(by_station(readings)).withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day"))
    # A reading also gives the days up to the next one, which have no values of their own.
    daily = days.withColumn("obs_date", F.explode(F.sequence("day", "until"))).withColumn(
        "observed", F.col("obs_date") == F.col("day"))
    usable = {m: F.when(F.col("observed") & known(m) & (F.col(m) >= 0), F.col(m)) for m in MEASURES}
    daily = daily.select("station", "obs_date", "city", "observed", *[value.alias(m) for m, value in usable.items()])
    # With a row for every day, the values around a gap that may be filled are at most so many rows away.
    rows = Window.partitionBy("station").orderBy("obs_date")
    before, after = rows.rowsBetween(-longest_gap, 0), rows.rowsBetween(0, longest_gap)
    point = {m: F.when(F.col(m).isNotNull(), F.struct("obs_date", F.col(m).alias("value"))) for m in MEASURES}
    ends = daily.withColumns({f"{m}_{side}": pick(point[m], ignorenulls=True).over(frame) for m in MEASURES
                              for side, pick, frame in (("from", F.last, before), ("to", F.first, after))})

    def line(m: str):
        start, end = F.col(f"{m}_from"), F.col(f"{m}_to")
        gap = F.datediff(end["obs_date"], start["obs_date"])
        share = F.datediff("obs_date", start["obs_date"]) / gap
        return F.when(gap.between(2, longest_gap + 1), start["value"] + (end["value"] - start["value"]) * share)

    filled = F.array_compact(F.array(*[F.when(F.col(m).isNull() & line(m).isNotNull(), F.lit(m)) for m in MEASURES]))
    return ends.select("station", "obs_date", "city", "observed",
                       *[F.coalesce(m, line(m)).alias(m) for m in MEASURES], filled.alias("filled"))
