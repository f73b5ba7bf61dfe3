"""The next day's score is forecast better than by the baselines, and never from later readings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from airscore.ml.forecast import CUTOFF, forecast_next_day, next_day_rows
from airscore.sources.tables import read_readings


def test_forecast_beats_yesterday_and_the_mean(spark, data_root):
    readings = read_readings(spark, os.path.join(data_root, "sf0.01"))
    mean = next_day_rows(readings).where(F.col("target_date") < F.lit(CUTOFF)).agg(F.avg("actual")).first()[0]
    errors = forecast_next_day(readings).where("actual is not null").agg(*[
        F.sqrt(F.avg(F.pow(guess - F.col("actual"), 2.0)))
        for guess in (F.col("predicted"), F.col("score_before"), F.lit(mean))]).first()
    assert errors[0] < 0.95 * min(errors[1], errors[2])


def test_later_readings_change_no_forecast(spark, small_tables):
    readings = read_readings(spark, small_tables)
    day = "2024-03-01"
    later = F.col("obs_date") >= F.lit(day)
    changed = readings.withColumns({"grade": F.when(later, "严重污染").otherwise(F.col("grade")),
                                    "pm25": F.when(later, 999.0).otherwise(F.col("pm25"))})
    plain = readings.where(F.col("obs_date").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    changed = changed.where(F.col("obs_date").rlike(r"^\d{4}-\d{2}-\d{2}$"))

    def forecasts(rows):
        known = forecast_next_day(rows).where(F.col("target_date") <= day)
        return {(r.station, r.target_date): round(r.predicted, 6) for r in known.collect()}

    assert len(forecasts(plain)) > 100
    assert forecasts(plain) == forecasts(changed)


def test_without_history_the_score_stays(spark, small_tables):
    rows = forecast_next_day(read_readings(spark, small_tables).where("obs_date > '2023'"))
    assert rows.where("predicted != score_before").count() == 0 < rows.count()
