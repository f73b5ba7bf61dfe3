"""What was known when: readings come in versions, and each holds until the next one lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airscore.functions.dates import parse_obs_date
from airscore.functions.numeric import nan_to_null
from airscore.schema import MEASURES


def reading_history(readings: DataFrame) -> DataFrame:
    """Every version of each station's day with the time from and until which it was the newest.

    ``known_until`` is null for the version that still holds. A version that
    another one of the same load time replaced never held: both times are equal.
    """
    versions = (readings.withColumn("obs_date", parse_obs_date("obs_date")).where("obs_date is not null")
                .dropDuplicates(["station", "obs_date", "reading_id"]))
    order = Window.partitionBy("station", "obs_date").orderBy("loaded_at", "reading_id")
    return versions.select(
        "station", "obs_date", "reading_id", "city", "grade", *MEASURES, F.col("loaded_at").alias("known_from"),
        F.lead("loaded_at").over(order).alias("known_until"), (F.row_number().over(order) == 1).alias("first_version"))


def known_at(history: DataFrame, moment) -> DataFrame:
    """The readings as anyone would have seen them at a moment, which is a timestamp or a column."""
    at = F.lit(moment)
    return history.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))


def model_staleness(readings: DataFrame, models: DataFrame) -> DataFrame:
    """What was known when each model was saved, and what was revised or added since.

    Readings are not joined with the models. Each version counts as a change at
    the time it came and, reversed, at the time it was replaced; changes are
    summed up between one model's time and the next, and then along the models.
    The times of the registered models, one for each, pass through the driver.
    """
    spark = readings.sparkSession
    moments = [r[0] for r in models.select(F.unix_micros("saved_at").alias("t")).distinct().orderBy("t").collect()]
    times = F.array(*[F.lit(t) for t in moments]).cast("array<bigint>")
    # The number of models saved before a change: the first model that knows of it.
    knows = F.size(F.filter(times, lambda t: t < F.unix_micros("at"))).alias("model")
    value, replaced = nan_to_null("pm25"), F.col("known_until").isNotNull()
    came = F.struct(F.col("known_from").alias("at"), F.lit(1).alias("sign"), "first_version")
    went = F.when(replaced, F.struct(F.col("known_until").alias("at"), F.lit(-1).alias("sign"), F.lit(False).alias("first_version")))
    changes = reading_history(readings).select(
        "obs_date", value.alias("pm25"), replaced.alias("replaced"),
        F.explode(F.array_compact(F.array(came, went))).alias("c")).select("obs_date", "pm25", "replaced", "c.*")
    sums = changes.groupBy(knows).agg(
        F.count_if("first_version").alias("days"), F.max("obs_date").alias("last_day"),
        F.sum(F.when(F.col("replaced"), F.col("sign")).otherwise(0)).alias("revised"),
        F.sum(F.col("sign") * F.col("pm25")).alias("pm25"),
        F.sum(F.when(F.col("pm25").isNotNull(), F.col("sign"))).alias("values"))
    # One row for each model's time and one for all that came later.
    every = spark.range(len(moments) + 1).select(F.col("id").cast("int").alias("model")).join(sums, "model", "left")
    so_far = Window.orderBy("model").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.orderBy("model").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def mean(frame):
        return F.try_divide(F.sum("pm25").over(frame), F.sum("values").over(frame))

    days = F.coalesce(F.sum("days").over(so_far), F.lit(0))
    known = every.select(
        "model", days.alias("days_known"), F.max("last_day").over(so_far).alias("last_day"),
        F.coalesce(F.sum("revised").over(so_far), F.lit(0)).alias("days_revised"),
        (F.coalesce(F.sum("days").over(total), F.lit(0)) - days).alias("days_added"),
        mean(so_far).alias("pm25_then"), mean(total).alias("pm25_now"))
    place = (F.array_position(times, F.unix_micros("saved_at")) - 1).cast("int")
    return models.select("model_id", "model_kind", "saved_at", place.alias("model")).join(known, "model").drop("model")
