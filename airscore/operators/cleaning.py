"""The cleaning step: null and date drop, derived columns, outlier rounds.

Outlier removal is sequential and global: each measure's quartiles come from
the rows that survived the previous measure, over all cities together.
Computing the seven fences at once keeps more rows and is wrong. Each round is
one small aggregation that returns two numbers to the driver; the fences then
become literal range predicates, so the cleaned table is a plain filtered scan
whose predicates reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airscore.functions.dates import parse_obs_date, season_of_month
from airscore.functions.grades import grade_score
from airscore.schema import CLEANED_COLUMNS, MEASURES

IQR_FACTOR = 1.5


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any double column.

    Text is not inspected: an empty string or an unknown grade is a value.
    """
    return df.na.drop(how="any")


def complete_condition(df: DataFrame, date_col: str = "obs_date") -> Column:
    """Predicate of the first cleaning step: complete row and a valid day."""
    cond = parse_obs_date(date_col).isNotNull()
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        cond = cond & ~missing
    return cond


def complete_readings(df: DataFrame) -> DataFrame:
    """First cleaning step: complete rows whose day text is a valid date.

    The day column comes back typed as a date.
    """
    cond = complete_condition(df)
    return df.where(cond).withColumn("obs_date", parse_obs_date("obs_date"))


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add ``score`` from the grade, ``year`` and ``month`` of the day, and ``season``."""
    return (df.withColumn("score", grade_score("grade"))
              .withColumn("year", F.year("obs_date").cast("int"))
              .withColumn("month", F.month("obs_date").cast("int"))
              .withColumn("season", season_of_month(F.month("obs_date"))))


def fences(q1: float | None, q3: float | None) -> tuple[float | None, float | None]:
    """The 1.5-IQR fences of two quartiles."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - IQR_FACTOR * iqr, q3 + IQR_FACTOR * iqr


def quartile_columns(column: str, approximate: bool = False, accuracy: int = 10000) -> Column:
    """Array [q1, q3] of a column: exact linear interpolation, or approximate.

    The exact form keeps a value-to-count map per partition, which stays small
    for readings with few distinct values. The approximate form is a
    Greenwald-Khanna sketch whose rank error is at most 1 / accuracy.
    """
    if approximate:
        return F.percentile_approx(column, [0.25, 0.75], accuracy)
    return F.percentile(column, F.array(F.lit(0.25), F.lit(0.75)))


def iqr_bounds(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Quartiles, IQR and fences of each column, each on its own over ``df``.

    One aggregation computes all of them in a single pass; one row per column.
    """
    aggs = [quartile_columns(c).alias(c) for c in columns]
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("q1"), F.col(c)[1].alias("q3"))
        for c in columns])).alias("b")).select("b.*")
    iqr = F.col("q3") - F.col("q1")
    return stacked.select(
        "column_name", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(IQR_FACTOR) * iqr).alias("lower"),
        (F.col("q3") + F.lit(IQR_FACTOR) * iqr).alias("upper"))


def iqr_filter(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Rows of ``df`` whose ``column`` lies within its own fences, ends inclusive."""
    row = df.agg(quartile_columns(column).alias("q")).first()
    q = row["q"]
    lower, upper = fences(q[0], q[1]) if q is not None else (None, None)
    if lower is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).between(F.lit(lower), F.lit(upper)))


@dataclass
class OutlierRound:
    """One outlier round: the column, its row counts, quartiles and fences."""
    step: int
    column_name: str
    rows_in: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    rows_out: int | None = None


def outlier_rounds(df: DataFrame, columns: list[str] = MEASURES, approximate: bool = False,
                   accuracy: int = 10000) -> tuple[Column, list[OutlierRound]]:
    """Run the sequential outlier rounds and return the keep predicate and the funnel.

    Only the measure columns are cached, for the duration of the rounds. Each
    round counts its input rows and computes its quartiles in one aggregation
    over the rows kept so far; the final count closes the funnel.
    """
    narrow = df.select(*columns)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if narrow.rdd.getNumPartitions() < parallelism:
        # A small input read as a single split: spread the cached measures
        # over the cores. Large inputs already arrive in many splits.
        narrow = narrow.repartition(parallelism)
    narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keep = F.lit(True)
        rounds: list[OutlierRound] = []
        for step, column in enumerate(columns, start=1):
            row = narrow.where(keep).agg(
                F.count(F.lit(1)).alias("n"),
                quartile_columns(column, approximate, accuracy).alias("q")).first()
            n, q = row["n"], row["q"]
            q1, q3 = (q[0], q[1]) if (q is not None and n > 0) else (None, None)
            lower, upper = fences(q1, q3)
            if rounds:
                rounds[-1].rows_out = n
            rounds.append(OutlierRound(step, column, n, q1, q3, lower, upper))
            if lower is None:
                keep = F.lit(False)
            else:
                keep = keep & F.col(column).between(F.lit(lower), F.lit(upper))
        if rounds:
            rounds[-1].rows_out = narrow.where(keep).count()
        return keep, rounds
    finally:
        narrow.unpersist()


def keep_condition(rounds: list[OutlierRound]) -> Column:
    """The keep predicate of a finished set of outlier rounds."""
    keep = F.lit(True)
    for r in rounds:
        if r.lower is None:
            return F.lit(False)
        keep = keep & F.col(r.column_name).between(F.lit(r.lower), F.lit(r.upper))
    return keep


FUNNEL_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("q1", T.DoubleType()),
    T.StructField("q3", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("rows_out", T.LongType()),
])


def funnel_frame(spark: SparkSession, rounds: list[OutlierRound]) -> DataFrame:
    """The outlier funnel as a DataFrame, one row per round."""
    rows = [(r.step, r.column_name, r.rows_in, r.q1, r.q3, r.lower, r.upper, r.rows_out)
            for r in rounds]
    return spark.createDataFrame(rows, FUNNEL_SCHEMA)


def iqr_cascade(df: DataFrame, columns: list[str] = MEASURES, approximate: bool = False,
                accuracy: int = 10000) -> DataFrame:
    """The sequential outlier rounds over ``df``, reported as a funnel."""
    _, rounds = outlier_rounds(df, columns, approximate, accuracy)
    return funnel_frame(df.sparkSession, rounds)


@dataclass
class CleaningResult:
    """Cleaned rows plus what the run measured along the way."""
    cleaned: DataFrame
    rounds: list[OutlierRound]
    keep: Column


def clean(readings: DataFrame, columns: list[str] = MEASURES, approximate: bool = False,
          accuracy: int = 10000, rounds: list[OutlierRound] | None = None) -> CleaningResult:
    """The whole cleaning step over landed readings, keeping the funnel.

    ``rounds`` from an earlier run over the same input skip the quartile
    passes; the cleaned rows are then a single filtered scan.
    """
    base = with_derived_columns(complete_readings(readings))
    if rounds is None:
        keep, rounds = outlier_rounds(base, columns, approximate, accuracy)
    else:
        keep = keep_condition(rounds)
    out_cols = [c for c in CLEANED_COLUMNS if c in base.columns]
    return CleaningResult(base.where(keep).select(*out_cols), rounds, keep)


def clean_readings(readings: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Drop incomplete rows and bad days, derive score and date columns, remove outliers.

    One output row per surviving input row (repeats kept), values unchanged,
    day typed as a date, columns as in ``CLEANED_COLUMNS``.
    """
    return clean(readings, columns).cleaned


def cleaning_audit(readings: DataFrame, result: CleaningResult | None = None) -> DataFrame:
    """Row counts as loaded, after the null and date drop, and after outlier removal.

    The last two counts come from the cleaning run's funnel, so only the
    loaded count needs a pass of its own.
    """
    if result is None:
        result = clean(readings)
    loaded = readings.count()
    complete = result.rounds[0].rows_in if result.rounds else readings.where(
        complete_condition(readings)).count()
    cleaned = result.rounds[-1].rows_out if result.rounds else complete
    return readings.sparkSession.createDataFrame(
        [("loaded", loaded), ("complete", complete), ("cleaned", cleaned)],
        "stage string, rows bigint")


def null_profile(readings: DataFrame) -> DataFrame:
    """Missing values of every column before anything is dropped.

    Null counts as missing everywhere, NaN too for double columns; an empty
    string or a token in a text column is a value. One pass, one row per column.
    """
    aggs = []
    for field in readings.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(field.name))
    wide = readings.agg(*aggs)
    names = [f.name for f in readings.schema.fields]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("missing"))
        for n in names])).alias("p")).select("p.*")


def readings_with_parsed_date(readings: DataFrame) -> DataFrame:
    """Landed readings with the day text kept and the parsed day and validity added."""
    return readings.select(
        "reading_id", F.col("obs_date").alias("obs_date_text"),
        parse_obs_date("obs_date").alias("obs_date"),
        F.coalesce(parse_obs_date("obs_date").isNotNull(), F.lit(False)).alias("valid"))


__all__ = [
    "CleaningResult", "OutlierRound", "clean", "clean_readings",
    "cleaning_audit", "complete_condition", "complete_readings", "drop_incomplete", "fences",
    "funnel_frame", "iqr_bounds", "iqr_cascade", "iqr_filter", "null_profile", "outlier_rounds",
    "readings_with_parsed_date", "with_derived_columns",
]
