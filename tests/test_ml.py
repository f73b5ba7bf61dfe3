"""Model input, split, scaling, metrics, the network and bundle storage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from airscore.ml.features import (
    FeatureError,
    Standardizer,
    feature_projection,
    regression_metrics,
    validation_flag,
    with_split,
)
from airscore.ml.forest import importances
from airscore.schema import FEATURES


def test_split_is_repeatable_and_partition_free(spark):
    ids = spark.range(-500, 2000).withColumnRenamed("id", "reading_id")
    a = {r.reading_id: r.split for r in with_split(ids).collect()}
    b = {r.reading_id: r.split for r in with_split(ids.repartition(7)).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.15 < share < 0.25


def test_split_hash_matches_md5_rule(spark):
    import hashlib
    ids = spark.createDataFrame([(123,), (-7,)], "reading_id long")
    got = {r.reading_id: r.split for r in with_split(ids).collect()}
    for rid, side in got.items():
        h = int(hashlib.md5(f"42:{rid}".encode()).hexdigest()[:8], 16)
        assert side == ("test" if h % 5 == 0 else "train")


def test_standardizer_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "a double, b double")
    model = Standardizer(["a", "b"]).fit(df)
    z = sorted(model.transform(df, keep=[]).collect())
    assert [round(r.z_a, 4) for r in z] == [-1.2247, 0.0, 1.2247]
    assert all(r.z_b == 0.0 for r in z)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(100, 90.0), (80, 80.0), (60, 70.0), (40, 40.0)],
                               "score int, prediction double")
    m = regression_metrics(df, by=None).first()
    assert abs(m.r2 - 0.9) < 1e-12 and round(m.rmse, 2) == 7.07 and m.n == 4


def test_regression_metrics_constant_label_gives_null(spark):
    df = spark.createDataFrame([(80, 79.0), (80, 81.0)], "score int, prediction double")
    assert regression_metrics(df, by=None).first().r2 is None


def test_feature_projection_refuses_bad_feature_lists(spark):
    df = spark.createDataFrame([(1, 1.0, 80)], "reading_id long, pm25 double, score int")
    with pytest.raises(FeatureError):
        feature_projection(df, FEATURES[:7])
    with pytest.raises(FeatureError):
        feature_projection(df)


def _synthetic(spark, n=1200, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 8))
    y = 60 + 15 * np.tanh(x[:, 0]) + 8 * x[:, 1] - 5 * x[:, 2] ** 2
    rows = [(int(i), *map(float, x[i]), float(y[i])) for i in range(n)]
    cols = ", ".join(f"z{i} double" for i in range(8))
    df = spark.createDataFrame(rows, f"reading_id long, {cols}, score double")
    return df.withColumn("is_validation", validation_flag(0.15)), [f"z{i}" for i in range(8)], y
