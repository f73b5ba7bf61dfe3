"""Raw CSV exports of readings: header names trimmed and mapped, missing tokens nulled.

Every cell is read as text first; the tokens that mean "missing" become null,
and the measures and day are typed afterwards, so a junk cell never fails
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airscore.functions.dates import parse_obs_date
from airscore.schema import HEADER_NAMES, MEASURES, MISSING_TOKENS

NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim white space around column names and map them to the project's names.

    Renaming by position first keeps names with dots (``PM2.5``) usable.
    """
    names = []
    for name in df.columns:
        trimmed = name.strip().lstrip("﻿").strip()
        names.append(HEADER_NAMES.get(trimmed, trimmed))
    return df.toDF(*names)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reading exports: every cell as text, missing tokens as null, measures typed.

    Rows come back with ``obs_date`` still as text; unknown extra columns
    pass through as text. All files must have the same header; one that orders
    its columns differently raises an error instead of mixing up values.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
                .option("inferSchema", False).option("enforceSchema", False).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    df = normalize_headers(raw)
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    cols = []
    for c in df.columns:
        cell = F.when(F.col(c).isNotNull() & ~F.array_contains(tokens, F.col(c)), F.col(c))
        if c in MEASURES:
            cell = F.when(cell.rlike(NUMBER), cell.cast("double"))
        cols.append(cell.alias(c))
    return df.select(*cols)


def typed_day(df: DataFrame) -> DataFrame:
    """The day text parsed to a date (null when invalid)."""
    return df.withColumn("obs_date", parse_obs_date("obs_date"))
