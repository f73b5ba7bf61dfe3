"""Delivered CSV files, held as one row per text line, parsed by each file's own header.

Every file names its columns on line 1, in its own order, possibly padded
and behind a byte-order mark. Data lines are split as CSV (double quotes
group commas and are removed), mapped to the project's columns through the
file's header, and typed. A line with the wrong field count, an invalid day
or a measure that is neither a number nor a missing token is set aside with
its reason. The header is attached to its lines by a join on the file name;
adaptive execution broadcasts the header side when its measured size is
small and splits a file with very many lines across tasks otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airscore.functions.dates import day_start_utc, parse_obs_date
from airscore.functions.numeric import nan_to_null
from airscore.operators.comparisons import by_station
from airscore.schema import HEADER_NAMES, MEASURES, MISSING_TOKENS

BOM = "﻿"
# A comma and the field behind it; double quotes group commas, up to the line's end if left open. It
# never goes back on what it has read, so a line of any length takes linear time and no stack.
CSV_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
# Plain decimal numbers such as 35, 35.0, -999, .5 or 1e3.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
PADDING = r"(?U)^\s+|\s+$"

# Why a line is set aside whose file has not delivered its header.
NO_HEADER = "no_header"

TEXT_COLUMNS = ["city", "station", "obs_date", "grade"]
FEED_COLUMNS = ["file_name", "line_no", "city", "station", "obs_date", "grade", *MEASURES]


def _strip_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def _names(line: Column) -> Column:
    """Trimmed names of a header line, mapped to the project's column names."""
    mapping = F.create_map(*[x for k, v in HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.transform(F.split(_strip_line(line), ","),
                       lambda n: F.coalesce(F.element_at(mapping, F.regexp_replace(n, PADDING, "")),
                                            F.regexp_replace(n, PADDING, "")))


def distinct_lines(feed_lines: DataFrame) -> DataFrame:
    """Each (file, line number) once: a file delivered twice repeats every line exactly."""
    return feed_lines.dropDuplicates(["file_name", "line_no"])


def feed_headers(feed_lines: DataFrame) -> DataFrame:
    """One row per file: byte-order mark flag, mapped column names, deliveries."""
    first = feed_lines.where(F.col("line_no") == 1)
    per_file = first.groupBy("file_name").agg(F.min("line").alias("line"),
                                              F.count(F.lit(1)).alias("deliveries"))
    return per_file.select("file_name", F.col("line").startswith(BOM).alias("has_bom"),
                           _names(F.col("line")).alias("columns"), "deliveries")


def _fields(line: Column) -> Column:
    """CSV fields of a data line, enclosing quotes removed and doubled quotes undone."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    quoted = lambda f: (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
    return F.transform(parts, lambda f: F.when(~f.contains('"'), f).when(
        quoted(f), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(F.replace(f, F.lit('"'), F.lit(""))))


def _cell(fields: Column, names: Column, column: str) -> Column:
    pos = F.array_position(names, F.lit(column)).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def parse_feed(feed_lines: DataFrame) -> DataFrame:
    """Every distinct data line with its parsed cells and the reason it is bad, if any.

    Columns: file_name, line_no, line, the typed reading columns, ``reason``
    (null for a good line). Lines of a file without a line 1 have the reason
    ``NO_HEADER``.
    """
    lines = distinct_lines(feed_lines)
    headers = (lines.where(F.col("line_no") == 1)
                    .select("file_name", _names(F.col("line")).alias("names")))
    data = (lines.where(F.col("line_no") > 1)
                 .withColumn("text", F.regexp_replace(F.col("line"), "\r$", ""))
                 .where(F.col("text") != ""))
    joined = data.join(headers, "file_name", "left")
    # A day starts with a digit, a repeated header does not, so few lines are read as headers.
    may_be_header = ~F.coalesce(_cell(F.col("fields"), F.col("names"), "obs_date").rlike(r"^\d"), F.lit(False))
    parsed = (joined.withColumn("fields", _fields(F.col("text")))
                    .where(~F.coalesce(F.when(may_be_header, _names(F.col("text")) == F.col("names")), F.lit(False))))
    missing = F.array(*[F.lit(t) for t in MISSING_TOKENS])

    def value(column: str) -> Column:
        raw = _cell(F.col("fields"), F.col("names"), column)
        return F.when(~F.array_contains(missing, raw), raw)

    cols = {c: value(c) for c in TEXT_COLUMNS + MEASURES}
    bad_number = F.lit(False)
    for m in MEASURES:
        bad_number = bad_number | F.coalesce(~cols[m].rlike(NUMBER), F.lit(False))
    day = parse_obs_date(cols["obs_date"])
    reason = (F.when(F.col("names").isNull(), F.lit(NO_HEADER))
               .when(F.size("fields") != F.size("names"), F.lit("field_count"))
               .when(day.isNull(), F.lit("bad_date"))
               .when(bad_number, F.lit("bad_number")))
    typed = [cols[c].alias(c) for c in ["city", "station"]] + [day.alias("obs_date"),
                                                               cols["grade"].alias("grade")]
    numbers = [F.when(cols[m].rlike(NUMBER), cols[m].cast("double")).alias(m) for m in MEASURES]
    return parsed.select("file_name", "line_no", "line", *typed, *numbers,
                         reason.alias("reason"))


def good_feed_rows(parsed: DataFrame) -> DataFrame:
    """Typed readings of the good lines."""
    return parsed.where(F.col("reason").isNull()).select(*FEED_COLUMNS)


def bad_feed_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines with file name, line number, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                           "reason")


def ingest_feed(feed_lines: DataFrame) -> DataFrame:
    """Typed readings of every good data line of the delivered files."""
    return good_feed_rows(parse_feed(feed_lines))


def delivery_time(file_name: Column) -> Column:
    """00:00 UTC of the delivery day written after ``inbox/`` in a file path."""
    day = F.try_to_date(F.regexp_extract(file_name, r"inbox/(\d{8})", 1), "yyyyMMdd")
    return day_start_utc(day)


MERGED_COLUMNS = ["station", "obs_date", "city", "grade", *MEASURES, "origin"]
# Partition of the current-readings table: the observation month as yyyymm.
PERIOD = "period"


def period_of(day: str) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


VERSION_KEYS = ["version_time", "origin_rank", "id_key", "file_key", "line_key"]


def landed_versions(readings: DataFrame) -> DataFrame:
    """Landed rows with a valid day, keyed for version ordering.

    Version time is ``loaded_at``; ties fall to the larger reading id.
    """
    return (readings.withColumn("obs_date", parse_obs_date("obs_date"))
                    .where(F.col("obs_date").isNotNull() & F.col("station").isNotNull())
                    .select("station", "obs_date", "city", "grade", *MEASURES,
                            F.col("loaded_at").alias("version_time"),
                            F.lit(0).alias("origin_rank"), F.col("reading_id").alias("id_key"),
                            F.lit(None).cast("string").alias("file_key"),
                            F.lit(None).cast("int").alias("line_key"),
                            F.lit("landed").alias("origin"))
                    .withColumn(PERIOD, period_of("obs_date")))


def feed_versions(feed_rows: DataFrame) -> DataFrame:
    """Parsed feed rows keyed for version ordering.

    Version time is 00:00 UTC of the delivery day; a feed row beats a landed
    row of the same time, and ties among feed rows fall to the larger file
    name, then line number.
    """
    return (feed_rows.where(F.col("obs_date").isNotNull() & F.col("station").isNotNull())
                     .select("station", "obs_date", "city", "grade", *MEASURES,
                             delivery_time(F.col("file_name")).alias("version_time"),
                             F.lit(1).alias("origin_rank"),
                             F.lit(None).cast("bigint").alias("id_key"),
                             F.col("file_name").alias("file_key"),
                             F.col("line_no").alias("line_key"), F.lit("feed").alias("origin"))
                     .withColumn(PERIOD, period_of("obs_date")))


def newest_versions(keyed: DataFrame) -> DataFrame:
    """The winning version per station and day, keeping the version keys.

    A max over a struct led by the version keys: an ordinary aggregate,
    combined map-side, so a station with many versions costs nothing extra.
    """
    best = F.max(F.struct(*VERSION_KEYS, "city", "grade", *MEASURES, "origin")).alias("w")
    return (keyed.groupBy(PERIOD, "station", "obs_date").agg(best)
                 .select(PERIOD, "station", "obs_date",
                         *[F.col(f"w.{c}").alias(c)
                           for c in VERSION_KEYS + ["city", "grade", *MEASURES, "origin"]]))


def merged_versions(readings: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The winning versions across landed rows and parsed feed rows.

    Readings are dealt by station first, since the aggregation sorts a task's
    versions and a file may hold more of them than one task can.
    """
    both = landed_versions(readings).unionByName(feed_versions(feed_rows))
    return newest_versions(by_station(both, readings.count()))


def merge_feed(readings: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Newest version of each station and day across landed rows and parsed feed rows.

    Landed rows with an invalid day are left out; copies and twice-delivered
    files count once, since identical versions tie exactly.
    """
    return merged_versions(readings, feed_rows).select(*MERGED_COLUMNS)


def delivery_report(feed_lines: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per delivered file: its good and bad lines, and what the good ones would do to the landed readings.

    A good line brings a new day, revises the newest landed version of its day,
    or is outdated because that one is newer than the file. ``aqi_change`` is the
    mean change of the revisions. Only landed readings of the delivered days are
    compared, so the cost beyond one scan follows the delivery.
    """
    parsed = parse_feed(feed_lines).select("file_name", "station", "obs_date", "aqi", "reason")
    good = parsed.where("reason is null")
    days = good.select("station", "obs_date").distinct()
    landed = newest_versions(landed_versions(readings).join(days, ["station", "obs_date"], "left_semi")).select(
        "station", "obs_date", "version_time", F.col("aqi").alias("landed_aqi"))
    newer = F.coalesce(delivery_time(F.col("file_name")) >= F.col("version_time"), F.lit(False))
    known = F.col("version_time").isNotNull()
    change = nan_to_null("aqi") - nan_to_null("landed_aqi")
    lines = good.join(landed, ["station", "obs_date"], "left").groupBy("file_name").agg(
        F.count("*").alias("good"), F.count_if(~known).alias("new_days"), F.count_if(known & newer).alias("revised"),
        F.count_if(known & ~newer).alias("outdated"), F.avg(F.when(known & newer, change)).alias("aqi_change"))
    bad = parsed.where("reason is not null").groupBy("file_name").agg(F.count("*").alias("bad"))
    counts = ["good", "bad", "new_days", "revised", "outdated"]
    return feed_lines.select("file_name").distinct().join(lines, "file_name", "left").join(
        bad, "file_name", "left").select("file_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "aqi_change")
