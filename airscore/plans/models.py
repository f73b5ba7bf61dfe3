"""Model jobs: train, evaluate, save, reuse, score and report both regressors.

Training data is the cleaned readings with a score; features are the eight
ordered columns, split by the id hash and z-scored with training statistics.
A trained bundle is reused when a registered bundle of the same kind has the
expected features and settings and was trained on the same rows (a
fingerprint of the training rows is stored with it); otherwise the model is
trained, saved and registered.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airscore.functions.dates import parse_obs_date
from airscore.functions.grades import grade_score
from airscore.functions.numeric import round_half_even
from airscore.ml import bundles as B
from airscore.ml.backtest import yearly_backtest
from airscore.ml.features import (
    ScalerModel,
    check_features,
    feature_projection,
    regression_metrics,
    split_hash,
    validation_flag,
    with_split,
)
from airscore.ml.forecast import forecast_next_day
from airscore.ml.forest import ForestParams, forest_predictions, importance_frame, importances, train_forest
from airscore.ml.network import NetworkParams, history_frame, train_network
from airscore.operators.assessment import (
    analysis_prompts,
    assess_latest,
    standin_forest_prediction,
    standin_network_prediction,
)
from airscore.operators.comparisons import city_name, known
from airscore.operators.reports import latest_reading
from airscore.plans.readings import cleaned_readings
from airscore.schema import FEATURES, LABEL, POLLUTANT_LIMITS
from airscore.session import work_path
from airscore.sources.tables import read_readings, read_saved_models

Z = [f"z_{f}" for f in FEATURES]

# Revision of each training method; a bundle trained by another revision is
# not reused even when its data and settings match.
TRAINING_REVISION = {"forest": 2, "network": 5}


def _fingerprint(kind: str, inp: "ModelInput") -> str:
    return f"{kind}-r{TRAINING_REVISION[kind]}:{inp.fingerprint}"


@dataclass
class ModelInput:
    """Projected rows with their split, the train-fitted scaler and row counts."""
    projected: DataFrame
    scaler: ScalerModel
    train_rows: int
    test_rows: int
    fingerprint: str

    def scaled(self, scaler: ScalerModel | None = None) -> DataFrame:
        s = scaler or self.scaler
        return s.transform(self.projected, keep=["reading_id", "split", LABEL])


def model_input(spark: SparkSession, tables_dir: str) -> ModelInput:
    """Model rows of a table folder and, in one pass, the scaler and fingerprint."""
    projected = with_split(feature_projection(cleaned_readings(spark, tables_dir)))
    is_train = F.col("split") == "train"
    aggs = [F.count_if(is_train).alias("n_train"), F.count_if(~is_train).alias("n_test"),
            F.sum(F.xxhash64("reading_id", LABEL, *FEATURES).cast("decimal(20,0)"))
            .alias("fp")]
    for f in FEATURES:
        aggs += [F.avg(F.when(is_train, F.col(f))).alias(f"m_{f}"),
                 F.stddev_pop(F.when(is_train, F.col(f))).alias(f"s_{f}")]
    row = projected.agg(*aggs).first()
    means = [float(row[f"m_{f}"] or 0.0) for f in FEATURES]
    scales = [1.0 if not row[f"s_{f}"] else float(row[f"s_{f}"]) for f in FEATURES]
    fp = f"{row['n_train']}:{row['n_test']}:{row['fp']}"
    return ModelInput(projected, ScalerModel(list(FEATURES), means, scales),
                      int(row["n_train"]), int(row["n_test"]), fp)


def _registry_path(spark: SparkSession) -> str:
    return work_path(spark, "models", "registry")


def _models_root(spark: SparkSession) -> str:
    return work_path(spark, "models", "bundles")


def _find_bundle(spark: SparkSession, kind: str, settings: dict, fingerprint: str) -> B.Bundle | None:
    usable = B.usable_bundles(B.read_registry(spark, _registry_path(spark)), kind, settings)
    for row in usable.orderBy(F.desc("saved_at"), F.desc("model_id")).collect():
        meta = B.read_meta(spark, row["artifact_path"])
        if meta is None or meta.get("fingerprint") != fingerprint:
            continue
        try:
            return B.load_bundle(spark, row["artifact_path"])
        except B.BundleError:
            continue
    return None


def forest_metrics(inp: ModelInput, bundle_scaler: ScalerModel, model) -> dict:
    test = inp.scaled(bundle_scaler).where(F.col("split") == "test")
    m = regression_metrics(forest_predictions(model, test), by=None).first()
    return {"r2": m["r2"], "rmse": m["rmse"], "n": m["n"]}


def obtain_forest(spark: SparkSession, tables_dir: str, params: ForestParams | None = None,
                  retrain: bool = False, inp: ModelInput | None = None) -> tuple[B.Bundle, ModelInput]:
    """The forest bundle for a table folder: reused if registered, else trained and saved."""
    params = params or ForestParams()
    inp = inp or model_input(spark, tables_dir)
    if not retrain:
        found = _find_bundle(spark, "forest", params.settings(), _fingerprint("forest", inp))
        if found is not None:
            return found, inp
    train = inp.scaled().where(F.col("split") == "train").persist()
    try:
        model = train_forest(train, Z, LABEL, params)
    finally:
        train.unpersist()
    metrics = forest_metrics(inp, inp.scaler, model)
    imps = importances(model, FEATURES)
    row = B.save_bundle(spark, _models_root(spark), "forest", model, inp.scaler, params.settings(),
                        {"r2": metrics["r2"], "rmse": metrics["rmse"]}, _fingerprint("forest", inp),
                        imps)
    B.register(spark, _registry_path(spark), row)
    return B.load_bundle(spark, row["artifact_path"]), inp


def _network_data(inp: ModelInput, scaler: ScalerModel, share: float) -> DataFrame:
    return (inp.scaled(scaler).where(F.col("split") == "train")
               .withColumn("is_validation", validation_flag(share)))


def network_scores(bundle: B.Bundle, scaled: DataFrame) -> DataFrame:
    """Add the network's unclamped ``prediction`` to scaled rows."""
    check_features(bundle.features)
    return scaled.withColumn("prediction", bundle.model.prediction(Z))


def obtain_network(spark: SparkSession, tables_dir: str, params: NetworkParams | None = None,
                   retrain: bool = False, inp: ModelInput | None = None) -> tuple[B.Bundle, ModelInput]:
    """The network bundle for a table folder: reused if registered, else trained and saved."""
    params = params or NetworkParams()
    inp = inp or model_input(spark, tables_dir)
    if not retrain:
        found = _find_bundle(spark, "network", params.settings(), _fingerprint("network", inp))
        if found is not None:
            return found, inp
    model = train_network(_network_data(inp, inp.scaler, params.validation_share), Z, LABEL, params)
    test = inp.scaled().where(F.col("split") == "test")
    m = regression_metrics(test.withColumn("prediction", model.prediction(Z)), by=None).first()
    metrics = {"r2": _round(m["r2"], 4), "rmse": _round(m["rmse"], 2),
               "best_epoch": model.best_epoch, "epochs_run": model.epochs_run}
    row = B.save_bundle(spark, _models_root(spark), "network", model, inp.scaler,
                        params.settings(), metrics, _fingerprint("network", inp))
    history_frame(spark, model).coalesce(1).write.mode("overwrite").parquet(
        f"{row['artifact_path']}/history")
    B.register(spark, _registry_path(spark), row)
    return B.load_bundle(spark, row["artifact_path"]), inp


def _round(x: float | None, places: int) -> float | None:
    if x is None:
        return None
    return float(np.rint(x * 10 ** places) / 10 ** places)


def forest_training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse), evaluate and save the forest; one summary row.

    Also writes the importance table next to the bundle.
    """
    bundle, inp = obtain_forest(spark, tables_dir)
    key = hashlib.md5(tables_dir.encode()).hexdigest()[:12]
    importance_frame(spark, bundle.importances).write.mode("overwrite").parquet(
        work_path(spark, "tables", key, "feature_importance"))
    return spark.createDataFrame(
        [("forest", inp.train_rows, inp.test_rows, bundle.metrics["r2"], bundle.metrics["rmse"])],
        "model_kind string, train_rows bigint, test_rows bigint, r2 double, rmse double")


def network_training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse), evaluate and save the network; one summary row."""
    bundle, inp = obtain_network(spark, tables_dir)
    return spark.createDataFrame(
        [("network", inp.train_rows, inp.test_rows, int(bundle.metrics["epochs_run"]),
          bundle.metrics["r2"], bundle.metrics["rmse"])],
        "model_kind string, train_rows bigint, test_rows bigint, epochs_run int, "
        "r2 double, rmse double")


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's importance of each feature, ranked."""
    bundle, _ = obtain_forest(spark, tables_dir)
    return importance_frame(spark, bundle.importances)


def forest_scored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest score of every model-input row, after its own scaler, to two places."""
    bundle, inp = obtain_forest(spark, tables_dir)
    scored = forest_predictions(bundle.model, inp.scaled(bundle.scaler))
    return scored.select("reading_id", "split", LABEL,
                         round_half_even("prediction", 2).alias("prediction"))


def network_scored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unclamped network score of every model-input row, to two places."""
    bundle, inp = obtain_network(spark, tables_dir)
    scored = network_scores(bundle, inp.scaled(bundle.scaler))
    return scored.select("reading_id", "split", LABEL,
                         round_half_even("prediction", 2).alias("prediction"))


def network_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network's per-epoch history, with the restored best epoch flagged."""
    bundle, _ = obtain_network(spark, tables_dir)
    return spark.read.parquet(f"{bundle.path}/history").orderBy("epoch")


def both_models_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models' metrics on the same current test rows."""
    forest, inp = obtain_forest(spark, tables_dir)
    network, _ = obtain_network(spark, tables_dir, inp=inp)
    test_f = inp.scaled(forest.scaler).where(F.col("split") == "test")
    test_n = inp.scaled(network.scaler).where(F.col("split") == "test")
    f = regression_metrics(forest_predictions(forest.model, test_f).withColumn(
        "model", F.lit("forest")))
    n = regression_metrics(network_scores(network, test_n).withColumn("model", F.lit("network")))
    n = n.select("model", "n", round_half_even("r2", 4).alias("r2"),
                 round_half_even("rmse", 2).alias("rmse"))
    return f.select("model", "n", "r2", "rmse").unionByName(n)


def split_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test side of every model-input row."""
    projected = feature_projection(cleaned_readings(spark, tables_dir))
    return with_split(projected).select("reading_id", "split")


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input: id, eight ordered features, label."""
    return feature_projection(cleaned_readings(spark, tables_dir))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored features of every model-input row, training statistics only."""
    inp = model_input(spark, tables_dir)
    return inp.scaler.transform(inp.projected, keep=["reading_id", "split"])


def standin_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R squared and RMSE of the stand-in scores on the test rows, per model."""
    cleaned = cleaned_readings(spark, tables_dir)
    rows = with_split(cleaned.where(F.col(LABEL).isNotNull())).where(F.col("split") == "test")
    both = rows.select(LABEL, F.explode(F.array(
        F.struct(F.lit("forest").alias("model"), standin_forest_prediction().alias("prediction")),
        F.struct(F.lit("network").alias("model"),
                 standin_network_prediction().alias("prediction")))).alias("p"))
    m = regression_metrics(both.select(LABEL, "p.model", "p.prediction"))
    is_nn = F.col("model") == "network"
    return m.select("model", "n",
                    F.when(is_nn, round_half_even("r2", 4)).otherwise(F.col("r2")).alias("r2"),
                    F.when(is_nn, round_half_even("rmse", 2)).otherwise(F.col("rmse")).alias("rmse"))


def network_sample_audit(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Actual and network-predicted score of a repeatable sample of k readings."""
    bundle, inp = obtain_network(spark, tables_dir)
    sample = (inp.projected.dropDuplicates(["reading_id"])
                 .withColumn("h", split_hash("reading_id"))
                 .orderBy("h", "reading_id").limit(k))
    scored = network_scores(bundle, bundle.scaler.transform(sample, keep=["reading_id", LABEL]))
    return scored.select("reading_id", F.col(LABEL).alias("actual"),
                         round_half_even("prediction", 2).alias("predicted"))


def _latest_predictions(bundle: B.Bundle | None, latest: DataFrame, kind: str) -> DataFrame | None:
    if bundle is None:
        return None
    scaled = bundle.scaler.transform(latest, keep=["city"])
    if kind == "forest":
        out = forest_predictions(bundle.model, scaled)
    else:
        out = network_scores(bundle, scaled)
    return out.select("city", F.col("prediction").alias(f"{kind}_prediction"))


def livability_assessment(spark: SparkSession, tables_dir: str, use_forest: bool = True,
                          use_network: bool = True) -> DataFrame:
    """Score every city's latest cleaned row with both models; levels and blend.

    A missing or unloadable model gives null prediction and level for it and
    null blend columns.
    """
    inp = model_input(spark, tables_dir)
    forest = network = None
    if use_forest:
        try:
            forest, _ = obtain_forest(spark, tables_dir, inp=inp)
        except B.BundleError:
            forest = None
    if use_network:
        try:
            network, _ = obtain_network(spark, tables_dir, inp=inp)
        except B.BundleError:
            network = None
    latest = latest_reading(cleaned_readings(spark, tables_dir)).cache()
    base = latest
    for kind, bundle in (("forest", forest), ("network", network)):
        preds = _latest_predictions(bundle, latest, kind)
        if preds is not None:
            base = base.join(preds, "city", "left")
    rf = F.col("forest_prediction") if forest is not None else None
    nn = F.col("network_prediction") if network is not None else None
    return assess_latest(base, rf, nn)


def persistence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save both models as new bundles, load them back, and compare test predictions."""
    forest, inp = obtain_forest(spark, tables_dir)
    network, _ = obtain_network(spark, tables_dir, inp=inp)
    root = work_path(spark, "models", "persistence")
    out = None
    for kind, bundle in (("forest", forest), ("network", network)):
        row = B.save_bundle(spark, root, kind, bundle.model, bundle.scaler, bundle.settings,
                            bundle.metrics, bundle.fingerprint, bundle.importances)
        loaded = B.load_bundle(spark, row["artifact_path"])
        if loaded.features != bundle.features or loaded.metrics != bundle.metrics:
            raise B.BundleError(f"{kind} bundle changed on its way through storage")
        test = inp.projected.where(F.col("split") == "test")
        if kind == "forest":
            scaled = bundle.scaler.transform(test, keep=["reading_id"])
            before = forest_predictions(bundle.model, scaled).withColumnRenamed("prediction", "before")
            if loaded.scaler.to_dict() != bundle.scaler.to_dict():
                raise B.BundleError("forest scaler changed on its way through storage")
            pair = forest_predictions(loaded.model, before).withColumnRenamed("prediction", "after")
        else:
            scaled = bundle.scaler.transform(test, keep=["reading_id"])
            pair = scaled.select("reading_id", bundle.model.prediction(Z).alias("before"),
                                 loaded.model.prediction(Z).alias("after"))
        pair = pair.select(F.lit(kind).alias("model"), "reading_id", "before", "after")
        out = pair if out is None else out.unionByName(pair)
    return out


EXPECTED_SETTINGS = {"forest": ForestParams().settings(), "network": NetworkParams().settings()}


def bundle_choice(spark: SparkSession, tables_dir: str, train_missing: bool = True) -> DataFrame:
    """Per model kind, the saved bundle to reuse or 'train'; trains and registers the latter."""
    decisions = B.choose_bundles(read_saved_models(spark, tables_dir), EXPECTED_SETTINGS)
    rows = decisions.collect()
    if train_missing:
        for r in rows:
            if r["action"] == "train":
                trainer = obtain_forest if r["model_kind"] == "forest" else obtain_network
                trainer(spark, tables_dir)
    return spark.createDataFrame(rows, decisions.schema)


def model_city_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One language-model prompt per city, with the grades both trained models predict."""
    return analysis_prompts(cleaned_readings(spark, tables_dir), livability_assessment(spark, tables_dir))


def repair_scores(readings: DataFrame, bundle: B.Bundle) -> DataFrame:
    """A score for every reading whose grade gives none, and where it comes from.

    A grade word that is only padded counts as that word ('grade'). Otherwise the
    forest estimates the score from the pollutants and the day ('model'), if
    none is missing or negative. What is left stays without one ('none').
    """
    day = parse_obs_date("obs_date")
    usable = day.isNotNull() & known(*POLLUTANT_LIMITS)
    for pollutant in POLLUTANT_LIMITS:
        usable = usable & (F.col(pollutant) >= 0)
    broken = readings.where(grade_score("grade").isNull()).dropDuplicates(["reading_id"]).select(
        "reading_id", "city", "station", day.alias("obs_date"), "grade", *POLLUTANT_LIMITS,
        F.year(day).alias("year"), F.month(day).alias("month"), grade_score(city_name(F.col("grade"))).alias("padded"),
        F.coalesce(usable, F.lit(False)).alias("usable"))
    kept = ["reading_id", "city", "station", "obs_date", "grade"]
    estimated = F.col("padded").isNull() & F.col("usable")
    model = forest_predictions(bundle.model, bundle.scaler.transform(broken.where(estimated), keep=kept))
    others = broken.where(~estimated)
    return model.select(*kept, F.col("prediction").alias("score"), F.lit("model").alias("source")).unionByName(
        others.select(*kept, F.col("padded").cast("double").alias("score"),
                      F.when(F.col("padded").isNull(), "none").otherwise("grade").alias("source")))


def repaired_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Livability scores for the landed readings that have none, with the forest trained on the others."""
    bundle, _ = obtain_forest(spark, tables_dir)
    return repair_scores(read_readings(spark, tables_dir), bundle)


def next_day_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's forecast score for the following day, from 2023 on, beside what came."""
    return forecast_next_day(read_readings(spark, tables_dir))


def unseen_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a forest trained on all earlier years predicts each year's scores."""
    return yearly_backtest(model_rows(spark, tables_dir))
