"""Column names, types and domain constants shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed readings table, in its stored column order.
READINGS_COLUMNS = [
    "reading_id", "city", "station", "obs_date", "grade",
    "aqi", "pm25", "pm10", "so2", "no2", "co", "o3",
    "loaded_at", "source_file",
]

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("aqi", T.DoubleType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("so2", T.DoubleType()),
    T.StructField("no2", T.DoubleType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("o3", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The seven measures, in the order the outlier rounds treat them.
MEASURES = ["aqi", "pm25", "pm10", "so2", "no2", "co", "o3"]

# The six pollutants with their daily limits (the radar view's scale).
POLLUTANT_LIMITS = {"pm25": 75.0, "pm10": 150.0, "so2": 50.0, "no2": 80.0, "co": 4.0, "o3": 200.0}

# The eight model features in input order, and the label.
FEATURES = ["pm25", "pm10", "so2", "no2", "co", "o3", "year", "month"]
LABEL = "score"

# Supplied grade words with their livability scores, best first.
GRADE_SCORES = [
    ("优", 100),
    ("良", 80),
    ("轻度污染", 60),
    ("中度污染", 40),
    ("重度污染", 20),
    ("严重污染", 0),
]
GOOD_GRADES = ["优", "良"]

# Livability levels: level, grade word, score, display colour, advice.
LEVELS = [
    (5, "优", 100, "#00FF00", "非常适宜"),
    (4, "良", 80, "#90EE90", "适宜居住"),
    (3, "轻度污染", 60, "#FFD700", "一般适宜"),
    (2, "中度污染", 40, "#FF8C00", "不太适宜"),
    (1, "重度污染", 20, "#FF0000", "不建议居住"),
    (0, "严重污染", 0, "#8B4513", "不建议居住"),
]
# Level whose attributes are shown for a level outside 0..5.
FALLBACK_LEVEL = 3
# Grade word used in prompts when a model gave no level.
UNKNOWN_GRADE_WORD = "未知"

# Seasons by month: spring 3-5, summer 6-8, autumn 9-11, winter otherwise.
SEASONS = [("春季", (3, 4, 5)), ("夏季", (6, 7, 8)), ("秋季", (9, 10, 11))]
WINTER = "冬季"

# Cell texts that mean "missing" in delivered CSV files (the pandas defaults).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Delivered CSV header names and the column each one fills.
HEADER_NAMES = {
    "城市": "city",
    "监测点": "station",
    "日期": "obs_date",
    "质量等级": "grade",
    "AQI指数": "aqi",
    "PM2.5": "pm25",
    "PM10": "pm10",
    "So2": "so2",
    "No2": "no2",
    "Co": "co",
    "O3": "o3",
}

# Cleaned readings: the landed columns with a typed date, then derived ones.
CLEANED_COLUMNS = READINGS_COLUMNS + ["score", "year", "month", "season"]
