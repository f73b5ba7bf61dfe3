"""DuckDB statements of the final results of the reading streams, as batch queries."""

from airscore.operators.cleaning_sql import PARSED_DAY

_DISTINCT = """
distinct_rows AS (SELECT DISTINCT reading_id, city, station, obs_date, grade, aqi, pm25,
                         timezone('UTC', loaded_at) AS loaded_at FROM aq_readings)
"""

STREAM_CITY_KPIS_SQL = "WITH " + _DISTINCT + """
SELECT city, count(*) AS readings,
       avg(CASE WHEN NOT isnan(aqi) THEN aqi END) AS aqi_mean,
       avg(CASE WHEN NOT isnan(pm25) THEN pm25 END) AS pm25_mean,
       max(loaded_at) AS last_loaded_at
FROM distinct_rows GROUP BY city
"""

STREAM_LATE_GRADE_COUNTS_SQL = "WITH " + _DISTINCT + f"""
, typed AS (SELECT city, grade, loaded_at, {PARSED_DAY} AS day FROM distinct_rows)
SELECT city, day AS obs_date, grade, count(*) AS readings FROM typed
WHERE day IS NOT NULL AND loaded_at <= CAST(day + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY city, day, grade
"""

STREAM_LATEST_STATION_READING_SQL = "WITH " + _DISTINCT + f"""
, typed AS (SELECT station, city, {PARSED_DAY} AS day, reading_id, aqi, loaded_at FROM distinct_rows)
SELECT station, city, day AS obs_date, reading_id, aqi, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station
                               ORDER BY day DESC, loaded_at DESC, reading_id DESC) AS rn
  FROM typed WHERE day IS NOT NULL) WHERE rn = 1
"""

STREAM_POLLUTION_EPISODES_SQL = f"""
WITH versions AS (
  SELECT DISTINCT reading_id, station, {PARSED_DAY} AS day, aqi, timezone('UTC', loaded_at) AS landed FROM aq_readings
), bad AS (
  SELECT * FROM (
    SELECT * FROM versions WHERE day IS NOT NULL AND landed <= day::TIMESTAMP + INTERVAL 8 DAY
    QUALIFY row_number() OVER (PARTITION BY station, day ORDER BY landed DESC, reading_id DESC) = 1)
  WHERE aqi > 200 AND NOT isnan(aqi)
)
SELECT station, min(day) AS start_date, max(day) AS end_date, count(*) AS days, max(aqi) AS peak_aqi, avg(aqi) AS mean_aqi
FROM (SELECT *, day - row_number() OVER (PARTITION BY station ORDER BY day)::INT AS run FROM bad)
GROUP BY station, run HAVING count(*) > 1
"""
