"""Model input, the repeatable train/test split, train-only scaling and metrics."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airscore.functions.numeric import round_half_even
from airscore.schema import FEATURES, LABEL

SPLIT_SEED = 42
TEST_MODULUS = 5


class FeatureError(ValueError):
    """The model input does not have the expected eight features."""


def check_features(features: list[str], columns: list[str] | None = None) -> None:
    """Refuse a feature list not of length eight, or one naming absent columns."""
    if len(features) != len(FEATURES):
        raise FeatureError(f"expected {len(FEATURES)} features, got {len(features)}: {features}")
    if columns is not None:
        missing = [f for f in features if f not in columns]
        if missing:
            raise FeatureError(f"input lacks feature columns {missing}")


def feature_projection(cleaned: DataFrame, features: list[str] = FEATURES,
                       label: str = LABEL) -> DataFrame:
    """Reading id, the eight features as doubles in order, and the label.

    Rows with a null label are left out; repeats are kept.
    """
    check_features(features, cleaned.columns)
    return (cleaned.where(F.col(label).isNotNull())
                   .select("reading_id", *[F.col(f).cast("double").alias(f) for f in features],
                           F.col(label).cast("int").alias(label)))


def split_hash(reading_id: str = "reading_id", seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of MD5('<seed>:<reading_id>') as a number.

    Depends on the id alone, so a row keeps its side under any partitioning
    and when data is appended.
    """
    text = F.concat(F.lit(f"{seed}:"), F.col(reading_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def with_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: 'test' when the split hash is divisible by 5, else 'train'."""
    h = split_hash("reading_id", seed)
    return df.withColumn("split", F.when(h % TEST_MODULUS == 0, F.lit("test"))
                                   .otherwise(F.lit("train")))


def validation_flag(share: float = 0.15, seed: int = SPLIT_SEED) -> Column:
    """True for about ``share`` of the training rows, by a second id hash."""
    text = F.concat(F.lit(f"validation:{seed}:"), F.col("reading_id").cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h % 10000) < F.lit(int(round(share * 10000)))


@dataclass
class ScalerModel:
    """Per-feature mean and population deviation (0 replaced by 1)."""
    features: list[str]
    means: list[float]
    scales: list[float]
    prefix: str = "z_"

    def columns(self) -> list[Column]:
        return [((F.col(f) - F.lit(m)) / F.lit(s)).alias(self.prefix + f)
                for f, m, s in zip(self.features, self.means, self.scales)]

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Add the z-scored features; ``keep`` chooses the other columns carried."""
        carried = [c for c in (keep if keep is not None else df.columns)]
        return df.select(*carried, *self.columns())

    def to_dict(self) -> dict:
        return {"features": self.features, "means": self.means, "scales": self.scales}

    @staticmethod
    def from_dict(d: dict) -> "ScalerModel":
        return ScalerModel(list(d["features"]), [float(x) for x in d["means"]],
                           [float(x) for x in d["scales"]])


@dataclass
class Standardizer:
    """Fits z-scoring on training rows: mean and population standard deviation."""
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def fit(self, train: DataFrame) -> ScalerModel:
        aggs = []
        for f in self.features:
            aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
        row = train.agg(*aggs).first()
        means = [float(row[f"m_{f}"]) if row[f"m_{f}"] is not None else 0.0 for f in self.features]
        scales = []
        for f in self.features:
            s = row[f"s_{f}"]
            scales.append(1.0 if s is None or s == 0.0 else float(s))
        return ScalerModel(list(self.features), means, scales)


def standardize(projected: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Z-scored features of every row, using statistics of the training rows only."""
    split = with_split(projected)
    scaler = Standardizer(features).fit(split.where(F.col("split") == "train"))
    return scaler.transform(split, keep=["reading_id", "split"])


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction",
                       by: str | None = "model") -> DataFrame:
    """Row count, R squared and RMSE per group in one aggregation.

    r2 = 1 - mse / population variance of the label (null when it is 0).
    """
    err = F.col(label).cast("double") - F.col(prediction)
    mse = F.avg(err * err)
    var = F.var_pop(F.col(label).cast("double"))
    aggs = [F.count(F.lit(1)).alias("n"),
            F.when(var > 0, F.lit(1.0) - mse / var).alias("r2"),
            F.sqrt(mse).alias("rmse")]
    return scored.groupBy(by).agg(*aggs) if by else scored.agg(*aggs)


def round_metrics(metrics: DataFrame, r2_places: int = 4, rmse_places: int = 2) -> DataFrame:
    """Round r2 and rmse, halves to even."""
    return (metrics.withColumn("r2", round_half_even("r2", r2_places))
                   .withColumn("rmse", round_half_even("rmse", rmse_places)))
