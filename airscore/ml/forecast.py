"""Forecast a station's livability score of the next day from its readings so far.

Everything the forecast rests on was measured on the day before or earlier: the
day's pollutants and score, means of the station's scores over the past week,
month and year, and the season of the day to come. A linear model joins them.
It is fitted in one pass over all training rows, of which only sums of products
leave the tasks, so neither rows nor passes grow with the data.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airscore.functions.grades import grade_score
from airscore.operators.comparisons import by_station, known, newest_days
from airscore.schema import POLLUTANT_LIMITS
from airscore.session import run_path

CUTOFF = date(2023, 1, 1)
PAST_DAYS = (7, 30, 365)
INPUTS = ["score_before", *[f"score_{n}_days" for n in PAST_DAYS], *POLLUTANT_LIMITS, "summer", "spring"]


def next_day_rows(readings: DataFrame) -> DataFrame:
    """Each usable reading with what is known on its day, and the score of the next day where there is one."""
    usable = F.col("score").isNotNull() & known(*POLLUTANT_LIMITS)
    for pollutant in POLLUTANT_LIMITS:
        usable = usable & (F.col(pollutant) >= 0)
    by_day = Window.partitionBy("station").orderBy("day")
    by_date = Window.partitionBy("station").orderBy(F.unix_date("day"))
    target = F.date_add("day", 1)
    # The year as a circle: high in July and in April.
    angle = F.dayofyear("target_date") * (2 * math.pi / 365.25)
    rows = newest_days(by_station(readings), "grade").withColumn("score", grade_score("grade")).withColumn("usable", usable)
    return rows.select(
        "station", target.alias("target_date"), F.col("score").alias("score_before"), *POLLUTANT_LIMITS, "usable",
        F.when(F.lead("day").over(by_day) == target, F.lead("score").over(by_day)).alias("actual"),
        *[F.avg(F.when(F.col("usable"), F.col("score"))).over(by_date.rangeBetween(1 - n, 0)).alias(f"score_{n}_days")
          for n in PAST_DAYS]).where("usable").drop("usable").withColumns(
        {"summer": -F.cos(angle), "spring": F.sin(angle)})


def forecast_next_day(readings: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Forecasts for every day from ``cutoff`` on that follows a usable reading, beside what came.

    A reading is usable if it has a score and all pollutants. The model learns
    from the days before ``cutoff`` only; without any, the score stays as it was.
    """
    # Written once: training and forecasting would each compute the windows again.
    path = run_path(readings.sparkSession, "next_day_rows")
    next_day_rows(readings).write.parquet(path)
    rows = readings.sparkSession.read.parquet(path)
    learned = rows.where((F.col("target_date") < F.lit(cutoff)) & F.col("actual").isNotNull())
    asked = rows.where(F.col("target_date") >= F.lit(cutoff))
    if learned.isEmpty():
        predicted = asked.withColumn("predicted", F.col("score_before").cast("double"))
    else:
        assembler = VectorAssembler(inputCols=INPUTS, outputCol="inputs")
        model = LinearRegression(featuresCol="inputs", labelCol="actual", predictionCol="predicted",
                                 solver="normal", regParam=1e-3).fit(assembler.transform(learned))
        predicted = model.transform(assembler.transform(asked))
    return predicted.select("station", "target_date", "score_before", "actual",
                            F.greatest(F.lit(0.0), F.least(F.lit(100.0), "predicted")).alias("predicted"))
