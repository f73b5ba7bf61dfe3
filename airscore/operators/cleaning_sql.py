"""DuckDB statements of what the cleaning operators return.

They run over views named after the tables (``aq_readings``) and serve as
independent oracles in the tests: the same rules, written as plain SQL.
"""

# Parsed observation day of a column named obs_date: the three accepted
# shapes, a real calendar day (try_cast rejects February 30) and year >= 1.
PARSED_DAY = r"""
CASE WHEN (regexp_matches(obs_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        OR regexp_matches(obs_date, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$')
        OR regexp_matches(obs_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00$'))
       AND CAST(regexp_extract(obs_date, '^([0-9]{4})', 1) AS INTEGER) >= 1
     THEN try_cast(printf('%04d-%02d-%02d',
            CAST(regexp_extract(obs_date, '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})', 1) AS INTEGER),
            CAST(regexp_extract(obs_date, '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})', 2) AS INTEGER),
            CAST(regexp_extract(obs_date, '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})', 3) AS INTEGER))
          AS DATE)
END"""

GRADE_SCORE = """
CAST(CASE grade WHEN '优' THEN 100 WHEN '良' THEN 80 WHEN '轻度污染' THEN 60
     WHEN '中度污染' THEN 40 WHEN '重度污染' THEN 20 WHEN '严重污染' THEN 0 END AS INTEGER)"""

SEASON = """
CASE WHEN month(obs_date) IN (3, 4, 5) THEN '春季' WHEN month(obs_date) IN (6, 7, 8) THEN '夏季'
     WHEN month(obs_date) IN (9, 10, 11) THEN '秋季' ELSE '冬季' END"""

COMPLETE_FILTER = """
reading_id IS NOT NULL AND city IS NOT NULL AND station IS NOT NULL AND grade IS NOT NULL
AND loaded_at IS NOT NULL AND source_file IS NOT NULL
AND aqi IS NOT NULL AND NOT isnan(aqi) AND pm25 IS NOT NULL AND NOT isnan(pm25)
AND pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2)
AND no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co)
AND o3 IS NOT NULL AND NOT isnan(o3)"""

_MEASURES = ["aqi", "pm25", "pm10", "so2", "no2", "co", "o3"]


def _cascade_ctes() -> str:
    parts = []
    prev = "derived"
    for i, m in enumerate(_MEASURES, start=1):
        parts.append(
            f"f{i} AS MATERIALIZED (SELECT quantile_cont({m}, 0.25) AS q1, "
            f"quantile_cont({m}, 0.75) AS q3, count(*) AS n FROM {prev}),\n"
            f"r{i} AS MATERIALIZED (SELECT p.* FROM {prev} p, f{i} "
            f"WHERE p.{m} >= f{i}.q1 - 1.5 * (f{i}.q3 - f{i}.q1) "
            f"AND p.{m} <= f{i}.q3 + 1.5 * (f{i}.q3 - f{i}.q1))")
        prev = f"r{i}"
    return ",\n".join(parts)


# CTE chain ending in ``complete`` (step 1) and ``cleaned`` (all steps).
CLEANED_CTES = f"""
WITH parsed AS (
  SELECT *, {PARSED_DAY} AS day FROM aq_readings
),
complete AS MATERIALIZED (
  SELECT reading_id, city, station, day AS obs_date, grade, aqi, pm25, pm10, so2, no2, co, o3,
         timezone('UTC', loaded_at) AS loaded_at, source_file
  FROM parsed WHERE day IS NOT NULL AND {COMPLETE_FILTER}
),
derived AS MATERIALIZED (
  SELECT *, {GRADE_SCORE} AS score, CAST(year(obs_date) AS INTEGER) AS year,
         CAST(month(obs_date) AS INTEGER) AS month, {SEASON} AS season
  FROM complete
),
{_cascade_ctes()},
cleaned AS (SELECT * FROM r7)
"""

CLEAN_READINGS_SQL = CLEANED_CTES + "SELECT * FROM cleaned"

DROP_INCOMPLETE_SQL = f"""
SELECT reading_id, city, station, obs_date, grade, aqi, pm25, pm10, so2, no2, co, o3,
       timezone('UTC', loaded_at) AS loaded_at, source_file
FROM aq_readings WHERE obs_date IS NOT NULL AND {COMPLETE_FILTER}
"""

GRADE_SCORE_SQL = f"SELECT reading_id, grade, {GRADE_SCORE} AS score FROM aq_readings"

PARSE_DATE_SQL = f"""
SELECT reading_id, obs_date AS obs_date_text, {PARSED_DAY} AS obs_date,
       ({PARSED_DAY}) IS NOT NULL AS valid
FROM aq_readings
"""

DATE_PARTS_SQL = f"""
SELECT reading_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (SELECT reading_id, {PARSED_DAY} AS d FROM aq_readings)
"""

SEASON_OF_READING_SQL = f"""
SELECT reading_id, m AS month,
       CASE WHEN m IS NULL THEN NULL WHEN m IN (3, 4, 5) THEN '春季' WHEN m IN (6, 7, 8) THEN '夏季'
            WHEN m IN (9, 10, 11) THEN '秋季' ELSE '冬季' END AS season
FROM (SELECT reading_id, CAST(month({PARSED_DAY}) AS INTEGER) AS m FROM aq_readings)
"""

IQR_BOUNDS_SQL = CLEANED_CTES + "\n".join([
    "SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,",
    "       q3 + 1.5 * (q3 - q1) AS upper FROM (",
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS column_name, quantile_cont({m}, 0.25) AS q1, "
        f"quantile_cont({m}, 0.75) AS q3 FROM complete" for m in _MEASURES),
    ")"])

IQR_FILTER_SQL = CLEANED_CTES + """
SELECT c.reading_id, c.city, c.station, c.obs_date, c.aqi FROM complete c, f1
WHERE c.aqi >= f1.q1 - 1.5 * (f1.q3 - f1.q1) AND c.aqi <= f1.q3 + 1.5 * (f1.q3 - f1.q1)
"""


def _funnel_rows() -> str:
    rows = []
    for i, m in enumerate(_MEASURES, start=1):
        nxt = f"(SELECT n FROM f{i + 1})" if i < len(_MEASURES) else "(SELECT count(*) FROM r7)"
        rows.append(
            f"SELECT CAST({i} AS INTEGER) AS step, '{m}' AS column_name, n AS rows_in, q1, q3, "
            f"q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
            f"{nxt} AS rows_out FROM f{i}")
    return "\nUNION ALL\n".join(rows)


IQR_CASCADE_SQL = CLEANED_CTES + _funnel_rows()

CLEANING_AUDIT_SQL = CLEANED_CTES + """
SELECT 'loaded' AS stage, (SELECT count(*) FROM aq_readings) AS rows
UNION ALL SELECT 'complete', (SELECT count(*) FROM complete)
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM cleaned)
"""

_ALL_COLUMNS = [("reading_id", False), ("city", False), ("station", False), ("obs_date", False),
                ("grade", False), ("aqi", True), ("pm25", True), ("pm10", True), ("so2", True),
                ("no2", True), ("co", True), ("o3", True), ("loaded_at", False),
                ("source_file", False)]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if dbl else "") + ") AS missing FROM aq_readings"
    for c, dbl in _ALL_COLUMNS)
