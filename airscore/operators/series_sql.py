"""DuckDB statements of what the reports on days in a row and on versions return."""

from airscore.operators.cleaning_sql import CLEAN_READINGS_SQL, PARSED_DAY

_WINNERS = f"""
versions AS (
  SELECT DISTINCT ON (reading_id) * REPLACE ({PARSED_DAY} AS obs_date, timezone('UTC', loaded_at) AS loaded_at),
         regexp_replace(city, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g') AS name
  FROM aq_readings WHERE ({PARSED_DAY}) IS NOT NULL
), winners AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY loaded_at DESC, reading_id DESC) = 1
)"""

CITY_POLLUTION_EPISODES_SQL = f"""
WITH {_WINNERS}, bad AS (
  SELECT name, station, obs_date, aqi FROM winners WHERE aqi IS NOT NULL AND NOT isnan(aqi) AND aqi > 150
), paired AS (
  SELECT a.* FROM bad a WHERE EXISTS (SELECT 1 FROM bad b WHERE b.station = a.station AND b.name = a.name
                                      AND abs(b.obs_date - a.obs_date) = 1)
), days AS (
  SELECT name, obs_date, obs_date - dense_rank() OVER (PARTITION BY name ORDER BY obs_date)::INT AS episode, station, aqi
  FROM paired
)
SELECT name AS city, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(DISTINCT obs_date) AS days, count(DISTINCT station) AS stations, max(aqi) AS peak_aqi
FROM days GROUP BY name, episode
"""

ROLLING_EXCEEDANCE_SQL = f"""
WITH {_WINNERS}, days AS (
  SELECT name AS city, obs_date, max(aqi) AS aqi FROM winners WHERE aqi IS NOT NULL AND NOT isnan(aqi) GROUP BY ALL
)
SELECT a.city, a.obs_date, count(*) AS days_observed,
       count(*) FILTER (b.aqi > 100) AS days_over_100, count(*) FILTER (b.aqi > 200) AS days_over_200
FROM days a JOIN days b ON a.city = b.city AND b.obs_date BETWEEN a.obs_date - 364 AND a.obs_date
GROUP BY ALL
"""

AIR_QUALITY_SUBTOTALS_SQL = f"""
SELECT city, season, year, count(*) AS readings, count(DISTINCT station) AS stations,
       avg(aqi) AS aqi_mean, median(aqi) AS aqi_median, avg(score) AS score_mean
FROM ({CLEAN_READINGS_SQL}) GROUP BY CUBE (city, season, year) HAVING count(*) > 0
"""

SAVED_MODEL_STALENESS_SQL = f"""
WITH {_WINNERS}, held AS (
  SELECT m.model_id, v.* FROM saved_models m JOIN versions v ON v.loaded_at <= timezone('UTC', m.saved_at)
  QUALIFY row_number() OVER (PARTITION BY m.model_id, station, obs_date ORDER BY v.loaded_at DESC, reading_id DESC) = 1
), known AS (
  SELECT model_id, count(*) AS days_known, max(t.obs_date) AS last_day,
         count(*) FILTER (t.reading_id <> w.reading_id) AS days_revised,
         avg(t.pm25) FILTER (NOT isnan(t.pm25)) AS pm25_then
  FROM held t JOIN winners w USING (station, obs_date) GROUP BY model_id
)
SELECT model_id, model_kind, timezone('UTC', saved_at) AS saved_at, coalesce(days_known, 0) AS days_known, last_day,
       coalesce(days_revised, 0) AS days_revised,
       (SELECT count(*) FROM winners) - coalesce(days_known, 0) AS days_added, pm25_then,
       (SELECT avg(pm25) FILTER (NOT isnan(pm25)) FROM winners) AS pm25_now
FROM saved_models LEFT JOIN known USING (model_id)
"""
