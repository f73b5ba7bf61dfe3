"""The model jobs end to end on the smallest table folder, in a workspace of their own."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from airscore.plans import models
from airscore.plans.readings import cleaned_readings
from airscore.schema import GRADE_SCORES
from airscore.sources.tables import read_readings


@pytest.fixture(scope="module")
def workspace(spark):
    spark.conf.set("spark.airscore.workspace", f"test-models-{uuid.uuid4().hex[:8]}")
    yield
    spark.conf.unset("spark.airscore.workspace")


def test_forest_report_and_reuse(spark, small_tables, workspace):
    first = models.forest_training_report(spark, small_tables).first()
    assert first.model_kind == "forest" and first.r2 >= 0.9 and first.rmse <= 8
    again = models.forest_training_report(spark, small_tables).first()
    assert again == first
    imps = models.forest_feature_importance(spark, small_tables).collect()
    assert len(imps) == 8 and abs(sum(r.importance for r in imps) - 1) < 1e-9
    assert [r.rank for r in sorted(imps, key=lambda r: r.rank)] == list(range(1, 9))


def test_forest_scores_stay_in_range(spark, small_tables, workspace):
    scored = models.forest_scored_readings(spark, small_tables)
    bounds = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert bounds[0] >= 0 and bounds[1] <= 100


def test_network_history_and_report(spark, small_tables, workspace):
    report = models.network_training_report(spark, small_tables).first()
    hist = models.network_history(spark, small_tables).collect()
    assert report.epochs_run == len(hist) and 1 <= len(hist) <= 100
    assert [h.epoch for h in hist] == list(range(1, len(hist) + 1))
    assert sum(1 for h in hist if h.best) == 1
    best = [h for h in hist if h.best][0]
    assert best.val_loss == min(h.val_loss for h in hist)
    assert len(hist) == min(100, best.epoch + 20)
    both = {r.model: r for r in models.both_models_report(spark, small_tables).collect()}
    assert both["forest"].n == both["network"].n and both["forest"].r2 > 0 and both["network"].r2 > 0


def test_persistence_and_assessment_laws(spark, small_tables, workspace):
    pairs = models.persistence_check(spark, small_tables)
    assert pairs.where(F.col("before") != F.col("after")).count() == 0
    assert {r.model for r in pairs.select("model").distinct().collect()} == {"forest", "network"}
    verdicts = models.livability_assessment(spark, small_tables).collect()
    assert all(v.nn_level >= 2 for v in verdicts)
    assert all(v.blend_score == 16 * v.rf_level + 4 * v.nn_level for v in verdicts)
    off = models.livability_assessment(spark, small_tables, use_network=False).collect()
    assert all(v.nn_prediction is None and v.blend_level is None for v in off)


def test_sample_audit_is_repeatable(spark, small_tables, workspace):
    a = models.network_sample_audit(spark, small_tables).collect()
    b = models.network_sample_audit(spark, small_tables).collect()
    assert len(a) == 5 and sorted(a) == sorted(b)


def test_missing_scores_are_repaired(spark, small_tables, workspace):
    readings = read_readings(spark, small_tables)
    # Made up for the test: a padded grade, and unknown ones with and without all pollutants.
    sample = readings.where("grade = '优' and not isnan(pm25) and pm25 >= 0").limit(1)
    odd = [sample.withColumns({"reading_id": F.lit(i).cast("long"), "grade": F.lit(grade), "pm25": F.lit(pm25),
                               **{m: F.lit(9.0) for m in ("pm10", "so2", "no2", "co", "o3")}})
           for i, grade, pm25 in ((1, "\u3000良 ", 5.0), (2, "无", 5.0), (3, None, 5.0), (4, "无", float("nan")))]
    bundle, _ = models.obtain_forest(spark, small_tables)
    table = readings.unionByName(odd[0]).unionByName(odd[1]).unionByName(odd[2]).unionByName(odd[3])
    rows = models.repair_scores(table, bundle).collect()
    found = {r.reading_id: (r.source, r.score) for r in rows}
    assert found[1] == ("grade", 80.0) and found[4] == ("none", None)
    assert found[2] == found[3] and found[2][0] == "model"
    known = [w for w, _ in GRADE_SCORES]
    assert len(rows) == table.where(~F.coalesce(F.col("grade").isin(known), F.lit(False))).select("reading_id").distinct().count()
    assert all(r.score is None or 0 <= r.score <= 100 for r in rows)
