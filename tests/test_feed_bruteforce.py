"""Feed ingest and merge against a plain-Python version on whole tables."""

from __future__ import annotations

import calendar
import csv
import math
import os
import re
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from airscore.operators import feed
from airscore.sources.tables import read_feed_lines, read_readings

HEADERS = {"城市": "city", "监测点": "station", "日期": "obs_date", "质量等级": "grade",
           "AQI指数": "aqi", "PM2.5": "pm25", "PM10": "pm10", "So2": "so2", "No2": "no2",
           "Co": "co", "O3": "o3"}
TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
          "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
MEASURES = ["aqi", "pm25", "pm10", "so2", "no2", "co", "o3"]
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def parse_day(text):
    if text is None:
        return None
    m = (re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})( 00:00:00)?", text)
         or re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", text))
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if y < 1 or not 1 <= mo <= 12 or not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    return date(y, mo, d)


def names_of(line):
    text = line.lstrip("﻿")
    if text.endswith("\r"):
        text = text[:-1]
    return [HEADERS.get(n.strip(), n.strip()) for n in text.split(",")]


def brute_ingest(lines):
    distinct = {}
    for f, n, text in lines:
        distinct[(f, n)] = text
    headers = {f: names_of(t) for (f, n), t in distinct.items() if n == 1}
    good = {}
    for (f, n), line in distinct.items():
        if n == 1 or f not in headers:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "" or names_of(text) == headers[f]:
            continue
        fields = next(csv.reader([text]))
        names = headers[f]
        if len(fields) != len(names):
            continue
        cell = {}
        for col in ["city", "station", "obs_date", "grade", *MEASURES]:
            v = fields[names.index(col)] if col in names else None
            cell[col] = None if v is None or v in TOKENS else v
        day = parse_day(cell["obs_date"])
        if day is None or any(cell[m] is not None and not NUMBER.match(cell[m]) for m in MEASURES):
            continue
        good[(f, n)] = (cell["city"], cell["station"], day, cell["grade"],
                        *[None if cell[m] is None else float(cell[m]) for m in MEASURES])
    return good


def rows_of(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in rows_of(f"{tables}/feed_lines.parquet")]
    want = brute_ingest(lines)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in
           feed.ingest_feed(read_feed_lines(spark, tables)).collect()}
    assert got == want


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in rows_of(f"{tables}/feed_lines.parquet")]
    best = {}
    for r in rows_of(f"{tables}/aq_readings.parquet"):
        day = parse_day(r["obs_date"])
        if day is None:
            continue
        order = (r["loaded_at"].astimezone(timezone.utc).replace(tzinfo=None), 0, r["reading_id"], "", 0)
        value = (r["city"], r["grade"], *[r[m] for m in MEASURES], "landed")
        k = (r["station"], day)
        if k not in best or order > best[k][0]:
            best[k] = (order, value)
    for (f, n), row in brute_ingest(lines).items():
        if row[1] is None:
            continue
        stamp = datetime.strptime(re.search(r"inbox/(\d{8})", f).group(1), "%Y%m%d")
        order = (stamp, 1, 0, f, n)
        k = (row[1], row[2])
        if k not in best or order > best[k][0]:
            best[k] = (order, (row[0], row[3], *row[4:], "feed"))
    want = {k: tuple(_key(x) for x in v[1]) for k, v in best.items()}
    merged = feed.merge_feed(read_readings(spark, tables), feed.ingest_feed(read_feed_lines(spark, tables)))
    got = {(r.station, r.obs_date): tuple(_key(x) for x in tuple(r)[2:]) for r in merged.collect()}
    assert got == want
