"""Column functions: grades, days, seasons, levels, blend and rounding."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from airscore.functions import (
    blend_level,
    blend_score,
    clamped_level,
    grade_score,
    level_attributes,
    parse_obs_date,
    round_half_even,
    score_level,
    season_of_month,
)


def col_values(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_grade_score_exact_match(spark):
    # Padded and unknown words are made up for the test, like real dirty grades.
    got = col_values(spark, ["优", "严重污染", "无", " 优", "良 ", "　优", "", None], grade_score,
                     "string")
    assert got == [100, 0, None, None, None, None, None, None]


def test_parse_obs_date_forms(spark):
    texts = ["2019-03-04", "2019/3/4", "2019/03/04", "2019-03-04 00:00:00", "2019-02-30",
             "0000-00-00", "0000-01-01", "#N/A", "20180704", "2019-13-01", "2019-3-4",
             "2019-03-04 12:00:00", "2020-02-29", None]
    got = col_values(spark, texts, parse_obs_date, "string")
    d = date(2019, 3, 4)
    assert got == [d, d, d, d, None, None, None, None, None, None, None, None,
                   date(2020, 2, 29), None]


def test_season_of_month(spark):
    got = col_values(spark, [2, 3, 6, 11, 12, None], season_of_month, "int")
    assert got == ["冬季", "春季", "夏季", "秋季", "冬季", None]


def test_score_level_floors(spark):
    got = col_values(spark, [-3.0, 19.99, 20.0, 99.9, 100.0, 130.0, None, float("nan")],
                     score_level)
    assert got == [0, 0, 1, 4, 5, 5, None, None]


def test_clamped_level_never_below_two(spark):
    got = col_values(spark, [10.0, 59.9, 60.0, 130.0, None, float("nan")], clamped_level)
    assert got == [2, 2, 3, 5, None, None]


def test_blend_of_levels(spark):
    pairs = [(5, 4), (4, 5), (3, 3), (0, 2), (0, 5), (None, 3)]
    df = spark.createDataFrame(pairs, "rf int, nn int")
    rows = df.select(blend_score("rf", "nn").alias("s")).select(
        "s", blend_level("s").alias("l")).collect()
    assert [(r.s, r.l) for r in rows] == [(96, 4), (84, 4), (60, 3), (8, 0), (20, 1),
                                          (None, None)]


def test_round_half_even_scales_then_rounds(spark):
    got = col_values(spark, [0.125, 1.015, 0.5, 2.5, 52.25], lambda c: round_half_even(c, 2))
    assert got == [0.12, 1.01, 0.5, 2.5, 52.25]
    assert col_values(spark, [0.25, 0.75], lambda c: round_half_even(c, 1)) == [0.2, 0.8]


def test_level_attributes(spark):
    df = spark.createDataFrame([(5,), (0,), (None,), (9,)], "level int")
    rows = df.select(level_attributes("level").alias("a")).collect()
    assert rows[0].a.level_grade == "优" and rows[0].a.colour == "#00FF00"
    assert rows[1].a.level_grade == "严重污染" and rows[1].a.advice == "不建议居住"
    assert rows[2].a is None
    assert rows[3].a.level_grade == "轻度污染"
