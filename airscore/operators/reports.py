"""Per-city reports over cleaned readings.

Every report groups by the city text exactly as stored, so a padded spelling
is its own city. Means, counts and maxima are algebraic, so Spark combines
them map-side before the shuffle and a city holding a large share of the rows
costs no more than any other. Medians are exact percentile aggregates whose
partial state is a value-to-count map per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airscore.functions.numeric import round_half_even
from airscore.schema import GOOD_GRADES, GRADE_SCORES, POLLUTANT_LIMITS


def _median(c: str) -> Column:
    return F.percentile(F.col(c), F.lit(0.5))


def _good_rate(places: int = 1) -> Column:
    good = F.count_if(F.col("grade").isin(*GOOD_GRADES))
    return round_half_even(F.lit(100.0) * good / F.count(F.lit(1)), places)


def city_filter(cleaned: DataFrame, cities: list[str] | tuple[str, ...] = ("澄川市",)) -> DataFrame:
    """Cleaned rows of the chosen cities, matched exactly, repeats kept."""
    return cleaned.where(F.col("city").isin(*cities))


def city_stats(cleaned: DataFrame, places: int = 2, extra: Sequence[Column] = ()) -> DataFrame:
    """Per city: AQI mean, median, min and max; PM2.5 mean and median; score mean and median.

    Medians interpolate linearly; null scores are skipped. Values are rounded
    to ``places`` decimals, halves to even; rows are sorted by city. ``extra``
    aggregates come first, as they are.
    """
    def r(c: Column) -> Column:
        return round_half_even(c, places)

    return (cleaned.groupBy("city").agg(
        *extra,
        r(F.avg("aqi")).alias("aqi_mean"),
        r(_median("aqi")).alias("aqi_median"),
        r(F.min("aqi")).alias("aqi_min"),
        r(F.max("aqi")).alias("aqi_max"),
        r(F.avg("pm25")).alias("pm25_mean"),
        r(_median("pm25")).alias("pm25_median"),
        r(F.avg("score")).alias("score_mean"),
        r(_median("score")).alias("score_median"))
        .orderBy("city"))


def distinct_cities(cleaned: DataFrame) -> DataFrame:
    """The cities present, each with its number of cleaned rows, sorted by name."""
    return cleaned.groupBy("city").agg(F.count(F.lit(1)).alias("readings")).orderBy("city")


def city_kpis(cleaned: DataFrame) -> DataFrame:
    """Headline means of AQI, PM2.5 and score per city, to one place."""
    return cleaned.groupBy("city").agg(
        round_half_even(F.avg("aqi"), 1).alias("aqi_mean"),
        round_half_even(F.avg("pm25"), 1).alias("pm25_mean"),
        round_half_even(F.avg("score"), 1).alias("score_mean"))


def good_rate(cleaned: DataFrame) -> DataFrame:
    """Percentage of each city's rows graded exactly 优 or 良, to one place.

    Unknown and padded grades stay in the denominator.
    """
    return cleaned.groupBy("city").agg(_good_rate(1).alias("good_rate"))


def grade_counts(cleaned: DataFrame) -> DataFrame:
    """Count of each grade text per city, ranked by count then grade text."""
    counts = cleaned.groupBy("city", "grade").agg(F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("city").orderBy(F.desc("readings"), F.asc("grade"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def grade_distribution(cleaned: DataFrame) -> DataFrame:
    """Counts and shares of exactly the six known grades per city, best first, zero-filled.

    Six conditional counts in one aggregation, then one row per grade; the
    share's denominator is the sum of the six counts (null when zero).
    """
    aggs = [F.count_if(F.col("grade") == word).alias(f"g{i}")
            for i, (word, _) in enumerate(GRADE_SCORES)]
    wide = cleaned.groupBy("city").agg(*aggs)
    total = sum((F.col(f"g{i}") for i in range(len(GRADE_SCORES))), F.lit(0))
    wide = wide.withColumn("total", total)
    rows = F.explode(F.array(*[
        F.struct(F.lit(word).alias("grade"), F.lit(5 - i).alias("level"),
                 F.col(f"g{i}").cast("bigint").alias("readings"))
        for i, (word, _) in enumerate(GRADE_SCORES)]))
    return (wide.select("city", "total", rows.alias("g"))
                .select("city", "g.grade", "g.level", "g.readings",
                        F.when(F.col("total") > 0, F.col("g.readings") / F.col("total"))
                        .alias("share")))


def pollutant_profile(cleaned: DataFrame, limits: dict[str, float] = POLLUTANT_LIMITS) -> DataFrame:
    """Each pollutant's city mean over its limit, capped at one after averaging."""
    wide = cleaned.groupBy("city").agg(*[F.avg(p).alias(p) for p in limits])
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("mean"),
                 F.when(F.col(p).isNotNull(), F.least(F.col(p) / F.lit(lim), F.lit(1.0)))
                 .alias("ratio"))
        for p, lim in limits.items()]))
    return wide.select("city", rows.alias("r")).select("city", "r.*")


def monthly_score(cleaned: DataFrame) -> DataFrame:
    """Mean score per city and month of the year, pooling all years, to two places."""
    return cleaned.groupBy("city", "month").agg(
        round_half_even(F.avg("score"), 2).alias("score_mean"))


def recent_trend(cleaned: DataFrame, rows: int = 30) -> DataFrame:
    """Each city's last ``rows`` readings (not days), numbered oldest first.

    Ranked by day then reading id, newest first. The filter on the row number
    lets Spark keep only the top rows per city in each partition before the
    shuffle, so a city with many rows sends at most ``rows`` per partition.
    """
    w = Window.partitionBy("city").orderBy(F.desc("obs_date"), F.desc("reading_id"))
    top = (cleaned.select("city", "obs_date", "reading_id", "aqi")
                  .withColumn("rn", F.row_number().over(w))
                  .where(F.col("rn") <= rows))
    n = F.count(F.lit(1)).over(Window.partitionBy("city"))
    return top.select("city", (n - F.col("rn") + 1).cast("int").alias("position"),
                      "obs_date", "reading_id", "aqi")


LATEST_FEATURES = ["pm25", "pm10", "so2", "no2", "co", "o3", "year", "month"]


def latest_reading(cleaned: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The model features of each city's latest row: greatest day, then larger id.

    A max over a struct keyed by (day, id) is an ordinary aggregate, combined
    map-side, so no city's rows are gathered in one place.
    """
    carried = LATEST_FEATURES + [c for c in (extra or []) if c not in LATEST_FEATURES]
    best = F.max(F.struct("obs_date", "reading_id", *carried)).alias("best")
    return (cleaned.groupBy("city").agg(best)
                   .select("city", "best.reading_id", "best.obs_date",
                           *[f"best.{c}" for c in carried]))


def city_year_summary(cleaned: DataFrame) -> DataFrame:
    """Per city and year: rows, AQI mean, score mean (two places) and good-day share."""
    return cleaned.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        round_half_even(F.avg("aqi"), 2).alias("aqi_mean"),
        round_half_even(F.avg("score"), 2).alias("score_mean"),
        _good_rate(1).alias("good_rate"))


def season_summary(cleaned: DataFrame) -> DataFrame:
    """Per city and season: rows and means of AQI, PM2.5, ozone and score, two places."""
    return cleaned.groupBy("city", "season").agg(
        F.count(F.lit(1)).alias("readings"),
        round_half_even(F.avg("aqi"), 2).alias("aqi_mean"),
        round_half_even(F.avg("pm25"), 2).alias("pm25_mean"),
        round_half_even(F.avg("o3"), 2).alias("o3_mean"),
        round_half_even(F.avg("score"), 2).alias("score_mean"))


def city_grade_partials(cleaned: DataFrame, measures: list[str]) -> DataFrame:
    """Per city and grade text: row count, and the sum and count of each measure.

    The partials let one shuffle on (city, grade) serve both the grade
    histogram and the per-city means.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_cnt")]
    aggs.append(F.max("obs_date").alias("latest_date"))
    return cleaned.groupBy("city", "grade").agg(*aggs)


def city_dashboard(cleaned: DataFrame) -> DataFrame:
    """The dashboard's headline numbers for every city at once.

    Rows, means of AQI, PM2.5 and score (one place), good-day rate, latest day
    and the grade histogram as a map. Built from (city, grade) partials, so
    the rows are shuffled once and the second grouping sees one row per grade.
    """
    measures = ["aqi", "pm25", "score"]
    parts = city_grade_partials(cleaned, measures)

    def mean(m: str) -> Column:
        return round_half_even(F.sum(f"{m}_sum") / F.sum(f"{m}_cnt"), 1)

    good = F.sum(F.when(F.col("grade").isin(*GOOD_GRADES), F.col("n")).otherwise(F.lit(0)))
    return parts.groupBy("city").agg(
        F.sum("n").cast("bigint").alias("readings"),
        mean("aqi").alias("aqi_mean"),
        mean("pm25").alias("pm25_mean"),
        F.when(F.sum("score_cnt") > 0, mean("score")).alias("score_mean"),
        round_half_even(F.lit(100.0) * good / F.sum("n"), 1).alias("good_rate"),
        F.max("latest_date").alias("latest_date"),
        F.map_from_entries(F.collect_list(F.struct("grade", F.col("n").cast("bigint"))))
        .alias("grade_counts"))


def approx_city_medians(cleaned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per city: exact row count and approximate AQI and PM2.5 medians.

    Each median is a value of the city's rows whose rank lies within
    ``readings / accuracy`` of the middle; the sketch's memory is bounded by
    ``accuracy``, not by the number of rows.
    """
    return cleaned.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("aqi", 0.5, accuracy).alias("aqi_median"),
        F.percentile_approx("pm25", 0.5, accuracy).alias("pm25_median"))


def air_quality_subtotals(cleaned: DataFrame) -> DataFrame:
    """Figures by city, season and year with every subtotal and the grand total; null stands for all.

    Every grouping takes its figures over all the readings it covers. Readings that are
    alike in city, season, year and AQI are counted first, which loses nothing that the
    means and medians need, so that the eight groupings repeat counts instead of readings.
    """
    keys = ["city", "season", "year"]
    alike = cleaned.groupBy(*keys, "aqi").agg(
        F.count("*").alias("n"), F.sum("score").alias("score_sum"), F.count("score").alias("score_n"))
    valued = F.when(F.col("aqi").isNotNull(), F.col("n"))
    figures = alike.cube(*keys).agg(
        F.grouping_id().alias("over"), F.sum("n").alias("readings"),
        (F.sum(F.col("aqi") * F.col("n")) / F.sum(valued)).alias("aqi_mean"),
        F.percentile("aqi", F.lit(0.5), F.col("n")).alias("aqi_median"),
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("score_mean"))
    stations = cleaned.select(*keys, "station").distinct().cube(*keys).agg(
        F.grouping_id().alias("over"), F.count_distinct("station").alias("stations"))
    same = F.col("f.over") == F.col("s.over")
    for key in keys:
        same = same & F.col(f"f.{key}").eqNullSafe(F.col(f"s.{key}"))
    return figures.alias("f").join(stations.alias("s"), same).select(
        *[f"f.{key}" for key in keys], "readings", "stations", "aqi_mean", "aqi_median", "score_mean")
