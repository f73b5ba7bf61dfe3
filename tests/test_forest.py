"""The forest on made-up rows: its limits, its repeatability and what it learns from several shards."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airscore.ml import forest
from airscore.ml.forest import ForestParams, train_forest

INPUTS = ["a", "b", "c"]


def _steps(spark, n=600):
    """The score follows ``a`` in four steps; ``c`` is constant."""
    rows = spark.range(n).select((F.col("id") * 37 % 200).cast("double").alias("a"),
                                 (F.col("id") % 7).cast("double").alias("b"), F.lit(1.0).alias("c"))
    return rows.withColumn("score", 100 - F.floor(F.col("a") / 50) * 20)


def _values(model, rows):
    return model.predict(rows.select(*INPUTS).toPandas().to_numpy())


def test_small_nodes_are_not_split(spark):
    rows = _steps(spark, 40)
    whole = train_forest(rows, INPUTS, params=ForestParams(trees=3, min_rows_to_split=100))
    assert len(set(_values(whole, rows))) == 1
    assert len(set(_values(train_forest(rows, INPUTS, params=ForestParams(trees=3)), rows))) > 1


def test_rows_in_another_order_grow_the_same_forest(spark):
    rows = _steps(spark)
    one, other = (train_forest(r, INPUTS, params=ForestParams(trees=4)) for r in (rows, rows.orderBy("b", F.desc("a"))))
    assert np.array_equal(one.threshold, other.threshold) and np.array_equal(one.value, other.value)


def test_several_shards_grow_one_forest(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAST_ROWS", 200)
    rows = _steps(spark)
    model = train_forest(rows, INPUTS, params=ForestParams(trees=5))
    # A tree may miss the values beside a step.
    assert np.abs(_values(model, rows) - rows.toPandas()["score"]).mean() < 1
    assert model.importances[0] == pytest.approx(1.0)
    scored = model.transform(rows).toPandas()
    assert np.array_equal(scored["prediction"], model.predict(scored[INPUTS].to_numpy()))


def test_no_rows_are_refused(spark):
    with pytest.raises(ValueError):
        train_forest(_steps(spark).limit(0), INPUTS)
