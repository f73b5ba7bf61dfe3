"""DuckDB statements of what the data-quality operators return."""

from airscore.operators.cleaning_sql import PARSED_DAY

DEDUPE_READINGS_SQL = """
SELECT DISTINCT reading_id, city, station, obs_date, grade, aqi, pm25, pm10, so2, no2, co, o3,
       timezone('UTC', loaded_at) AS loaded_at, source_file
FROM aq_readings
"""

CURRENT_READINGS_SQL = f"""
WITH v AS (
  SELECT DISTINCT station, {PARSED_DAY} AS obs_date, reading_id, city,
         timezone('UTC', loaded_at) AS loaded_at
  FROM aq_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date
                               ORDER BY loaded_at DESC, reading_id DESC) AS rn,
         count(*) OVER (PARTITION BY station, obs_date) AS versions
  FROM v WHERE obs_date IS NOT NULL
)
SELECT station, obs_date, reading_id, city, loaded_at, versions FROM ranked WHERE rn = 1
"""

_MEASURES = ["aqi", "pm25", "pm10", "so2", "no2", "co", "o3"]
_MISSING = " OR ".join(["grade IS NULL"] + [f"{m} IS NULL OR isnan({m})" for m in _MEASURES])
_NEGATIVE = " OR ".join(f"coalesce({m} < 0, false)" for m in _MEASURES)

VALIDATE_READINGS_SQL = f"""
WITH flagged AS (
  SELECT DISTINCT reading_id, list_sort(list_filter([
    CASE WHEN {_MISSING} THEN 'missing_value' END,
    CASE WHEN ({PARSED_DAY}) IS NULL THEN 'bad_date' END,
    CASE WHEN grade IS NOT NULL AND grade NOT IN ('优', '良', '轻度污染', '中度污染', '重度污染', '严重污染')
         THEN 'unknown_grade' END,
    CASE WHEN {_NEGATIVE} THEN 'negative_value' END,
    CASE WHEN regexp_replace(city, '^[\\s\\x{{3000}}\\x{{00A0}}]+|[\\s\\x{{3000}}\\x{{00A0}}]+$', '', 'g') <> city
         THEN 'padded_city' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM aq_readings
)
SELECT reading_id, reasons FROM flagged WHERE len(reasons) > 0
"""

_TRIMMED = "regexp_replace(city, '^[\\s\\x{3000}\\x{00A0}]+|[\\s\\x{3000}\\x{00A0}]+$', '', 'g')"

STATION_COVERAGE_SQL = f"""
WITH days AS (
  SELECT station, {PARSED_DAY} AS day, {_TRIMMED} AS city_name, count(*) AS n
  FROM aq_readings GROUP BY ALL
), valid AS (SELECT * FROM days WHERE day IS NOT NULL),
cities AS (
  SELECT station, city_name AS city FROM (
    SELECT station, city_name, sum(n) AS n,
           row_number() OVER (PARTITION BY station ORDER BY sum(n) DESC, city_name DESC) AS rn
    FROM valid GROUP BY station, city_name) WHERE rn = 1
), span AS (
  SELECT station, min(day) AS first_day, max(day) AS last_day,
         count(DISTINCT day) AS days_with_reading FROM valid GROUP BY station
)
SELECT s.station, c.city, s.first_day, s.last_day, s.days_with_reading,
       CAST(datediff('day', s.first_day, s.last_day) + 1 - s.days_with_reading AS BIGINT) AS missing_days,
       s.days_with_reading / (datediff('day', s.first_day, s.last_day) + 1) AS coverage
FROM span s JOIN cities c ON c.station = s.station
"""

CITY_SPELLING_VARIANTS_SQL = f"""
WITH counts AS (
  SELECT city, count(*) AS n, {_TRIMMED} AS name
  FROM (SELECT DISTINCT reading_id, city FROM aq_readings) GROUP BY city
)
SELECT name AS city, count(*) AS spellings, sum(n) AS readings,
       map(list(city ORDER BY city), list(n ORDER BY city)) AS variants
FROM counts GROUP BY name
HAVING count(*) > 1 OR bool_or(city <> name)
"""

RESTATEMENT_DRIFT_SQL = f"""
WITH v AS (
  SELECT DISTINCT station, {PARSED_DAY} AS obs_date, reading_id, city, grade, aqi,
         timezone('UTC', loaded_at) AS loaded_at
  FROM aq_readings
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY station, obs_date) AS versions,
         row_number() OVER (PARTITION BY station, obs_date ORDER BY loaded_at, reading_id) AS first_rn,
         row_number() OVER (PARTITION BY station, obs_date
                            ORDER BY loaded_at DESC, reading_id DESC) AS newest_rn
  FROM v WHERE obs_date IS NOT NULL
)
SELECT n.station, n.obs_date, n.city, n.versions, f.aqi AS first_aqi, n.aqi AS newest_aqi,
       n.aqi - f.aqi AS aqi_change, f.grade AS first_grade, n.grade AS newest_grade,
       f.grade IS DISTINCT FROM n.grade AS grade_changed,
       CAST(datediff('day', CAST(f.loaded_at AS DATE), CAST(n.loaded_at AS DATE)) AS INTEGER) AS delay_days
FROM ranked n JOIN ranked f
  ON f.station = n.station AND f.obs_date = n.obs_date AND f.first_rn = 1
WHERE n.newest_rn = 1 AND n.versions > 1
"""

POLLUTION_EPISODES_SQL = f"""
WITH v AS (
  SELECT station, {PARSED_DAY} AS day, city, aqi, loaded_at, reading_id FROM aq_readings
), newest AS (
  SELECT station, day, city, aqi FROM (
    SELECT *, row_number() OVER (PARTITION BY station, day ORDER BY loaded_at DESC, reading_id DESC) AS rn
    FROM v WHERE day IS NOT NULL) WHERE rn = 1
), polluted AS (
  SELECT *, date_diff('day', DATE '1970-01-01', day)
            - row_number() OVER (PARTITION BY station ORDER BY day) AS run
  FROM newest WHERE aqi > 200 AND NOT isnan(aqi)
)
SELECT station, arg_max(city, day) AS city, min(day) AS start_day, max(day) AS end_day,
       count(*) AS days, max(aqi) AS peak_aqi, avg(aqi) AS mean_aqi
FROM polluted GROUP BY station, run HAVING count(*) >= 2
"""

EXCEEDANCE_DAYS_SQL = f"""
WITH v AS (
  SELECT station, {PARSED_DAY} AS day, city, aqi, loaded_at, reading_id FROM aq_readings
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, day ORDER BY loaded_at DESC, reading_id DESC) AS rn
    FROM v WHERE day IS NOT NULL) WHERE rn = 1
), per_station AS (
  SELECT city, CAST(year(day) AS INTEGER) AS year, station, count(*) AS days,
         count(*) FILTER (WHERE aqi IS NOT NULL AND NOT isnan(aqi) AND aqi > 100) AS over_100,
         count(*) FILTER (WHERE aqi IS NOT NULL AND NOT isnan(aqi) AND aqi > 200) AS over_200
  FROM newest GROUP BY ALL
)
SELECT city, year, CAST(sum(days) AS BIGINT) AS station_days,
       CAST(sum(over_100) AS BIGINT) AS days_over_100, CAST(sum(over_200) AS BIGINT) AS days_over_200,
       arg_max(station, (over_100, station)) AS worst_station
FROM per_station GROUP BY city, year
"""
