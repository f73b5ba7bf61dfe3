"""Table writers: Parquet for typed tables, CSV with one flat header row on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airscore.session import path_exists


# Microseconds and the offset, so that a timestamp survives a round trip.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A CSV file whose cells may hold line breaks is read by one task, so none may grow with the table.
ROWS_PER_CSV_FILE = 500_000


class NotATableError(ValueError):
    """The target exists but is not a table written by Spark, so it is left alone."""


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` as Parquet or as UTF-8 CSV with a header row.

    Only a missing path or a folder that Spark wrote (it holds a ``_SUCCESS``
    marker) is replaced; any other existing path raises ``NotATableError``.
    """
    spark = df.sparkSession
    if path_exists(spark, path) and not path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        raise NotATableError(f"{path} exists and is not a table written by Spark")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        # Spark's CSV writer trims cell text unless told not to; padded values
        # such as " 优" must survive a round trip.
        (writer.option("header", True).option("encoding", "UTF-8").option("escape", '"')
               .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
               .option("timestampFormat", TIMESTAMPS)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
    else:
        raise ValueError(f"unknown table format {fmt}")


def read_written(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table`` with its known schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    # The writer leaves a null cell empty and writes an empty string as "";
    # a null marker that never occurs keeps the two apart when reading.
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
                 .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\u0001")
                 .option("multiLine", True).option("timestampFormat", TIMESTAMPS)
                 .option("emptyValue", "").csv(path))
