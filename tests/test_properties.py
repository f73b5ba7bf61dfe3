"""Property tests: laws that hold for any input, checked on generated readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airscore.functions import blend_level, blend_score, clamped_level, score_level
from airscore.ml.features import with_split
from airscore.operators import cleaning, reports
from conftest import reading, readings_df

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

# Made-up city names and grade texts, including a padded and an unknown one.
CITIES = ["甲测试市", "乙测试县", " 甲测试市"]
GRADES = ["优", "良", "轻度污染", "中度污染", "重度污染", "严重污染", "无", " 良"]
DATES = ["2020-01-05", "2020/2/7", "2021-07-01 00:00:00", "2019-02-30", "#N/A"]
measure = st.one_of(st.floats(0, 500, allow_nan=False).map(lambda v: float(round(v))),
                    st.just(float("nan")), st.none())

row = st.builds(lambda i, c, g, d, a, p, s: reading(i, city=c, grade=g, obs_date=d, aqi=a, pm25=p,
                                                       so2=s),
                st.integers(0, 40), st.sampled_from(CITIES), st.sampled_from(GRADES),
                st.sampled_from(DATES), measure, measure, measure)


@SETTINGS
@given(st.lists(row, min_size=0, max_size=40))
def test_cleaning_is_a_subset_independent_of_partitioning(spark, rows):
    df = readings_df(spark, rows)
    cleaned = cleaning.clean_readings(df).select("reading_id", "city", "aqi").collect()
    again = cleaning.clean_readings(df.repartition(3)).select("reading_id", "city", "aqi").collect()
    assert sorted(cleaned) == sorted(again)
    landed = {(r[0], r[1]) for r in rows}
    assert all((r.reading_id, r.city) in landed for r in cleaned)
    audit = [r.rows for r in cleaning.cleaning_audit(df).orderBy(F.desc("rows")).collect()]
    assert audit == sorted(audit, reverse=True) and audit[0] == len(rows)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_distribution_has_six_rows_per_city(spark, rows):
    base = cleaning.with_derived_columns(cleaning.complete_readings(readings_df(spark, rows)))
    dist = reports.grade_distribution(base).collect()
    cities = {r.city for r in base.select("city").collect()}
    assert len(dist) == 6 * len(cities)
    for city in cities:
        shares = [r.share for r in dist if r.city == city and r.share is not None]
        assert not shares or abs(sum(shares) - 1) < 1e-9


@SETTINGS
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=60))
def test_split_is_disjoint_and_complete(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "reading_id long")
    sides = with_split(df).collect()
    assert len(sides) == len(ids)
    by_id = {}
    for r in sides:
        by_id.setdefault(r.reading_id, set()).add(r.split)
    assert all(len(v) == 1 for v in by_id.values())


@SETTINGS
@given(st.lists(st.one_of(st.floats(-200, 300, allow_nan=False), st.none()), min_size=1,
                max_size=30),
       st.lists(st.one_of(st.floats(-200, 300, allow_nan=False), st.none()), min_size=1,
                max_size=30))
def test_level_laws(spark, rf, nn):
    pairs = list(zip(rf, nn))
    df = spark.createDataFrame(pairs, "rf double, nn double")
    out = df.select(score_level("rf").alias("r"), clamped_level("nn").alias("n")) \
            .select("r", "n", blend_score("r", "n").alias("s")) \
            .select("r", "n", "s", blend_level("s").alias("b")).collect()
    for (x, y), o in zip(pairs, out):
        assert (o.r is None) == (x is None) and (o.n is None) == (y is None)
        if o.r is not None:
            assert 0 <= o.r <= 5 and o.r == max(0, min(5, int(x // 20)))
        if o.n is not None:
            assert 2 <= o.n <= 5
        if o.s is not None:
            assert o.s == 16 * o.r + 4 * o.n and o.b == max(0, min(5, o.s // 20))


def test_ignore_order_of_arrival(spark):
    base = [reading(i, aqi=float(40 + i), loaded_at=datetime(2020, 1, 1) + timedelta(hours=i))
            for i in range(30)]
    a = cleaning.clean_readings(readings_df(spark, base)).collect()
    b = cleaning.clean_readings(readings_df(spark, list(reversed(base)))).collect()
    assert sorted(a) == sorted(b)
