"""DuckDB statements of what the per-city report operators return."""

from airscore.operators.cleaning_sql import CLEANED_CTES


def _r(expr: str, places: int) -> str:
    scale = 10 ** places
    return f"round_even(({expr}) * {scale}, 0) / {scale}"


CITY_FILTER_SQL = CLEANED_CTES + "SELECT * FROM cleaned WHERE city IN ('澄川市')"

CITY_STATS_SQL = CLEANED_CTES + f"""
SELECT city,
  {_r('avg(aqi)', 2)} AS aqi_mean, {_r('quantile_cont(aqi, 0.5)', 2)} AS aqi_median,
  {_r('min(aqi)', 2)} AS aqi_min, {_r('max(aqi)', 2)} AS aqi_max,
  {_r('avg(pm25)', 2)} AS pm25_mean, {_r('quantile_cont(pm25, 0.5)', 2)} AS pm25_median,
  {_r('avg(score)', 2)} AS score_mean, {_r('quantile_cont(score, 0.5)', 2)} AS score_median
FROM cleaned GROUP BY city ORDER BY city
"""

DISTINCT_CITIES_SQL = CLEANED_CTES + """
SELECT city, count(*) AS readings FROM cleaned GROUP BY city ORDER BY city
"""

CITY_KPIS_SQL = CLEANED_CTES + f"""
SELECT city, {_r('avg(aqi)', 1)} AS aqi_mean, {_r('avg(pm25)', 1)} AS pm25_mean,
       {_r('avg(score)', 1)} AS score_mean
FROM cleaned GROUP BY city
"""

_GOOD = "100.0 * count(*) FILTER (WHERE grade IN ('优', '良')) / count(*)"

GOOD_RATE_SQL = CLEANED_CTES + f"""
SELECT city, {_r(_GOOD, 1)} AS good_rate FROM cleaned GROUP BY city
"""

GRADE_COUNTS_SQL = CLEANED_CTES + """
SELECT city, grade, readings,
       CAST(row_number() OVER (PARTITION BY city ORDER BY readings DESC, grade ASC) AS INTEGER) AS rank
FROM (SELECT city, grade, count(*) AS readings FROM cleaned GROUP BY city, grade)
"""

GRADE_DISTRIBUTION_SQL = CLEANED_CTES + """
, grades(grade, level) AS (VALUES ('优', 5), ('良', 4), ('轻度污染', 3), ('中度污染', 2),
                                  ('重度污染', 1), ('严重污染', 0)),
cities AS (SELECT DISTINCT city FROM cleaned),
counts AS (SELECT city, grade, count(*) AS n FROM cleaned GROUP BY city, grade),
filled AS (
  SELECT c.city, g.grade, CAST(g.level AS INTEGER) AS level, CAST(coalesce(k.n, 0) AS BIGINT) AS readings
  FROM cities c CROSS JOIN grades g LEFT JOIN counts k ON k.city = c.city AND k.grade = g.grade
)
SELECT city, grade, level, readings,
       CASE WHEN sum(readings) OVER (PARTITION BY city) > 0
            THEN readings / sum(readings) OVER (PARTITION BY city) END AS share
FROM filled
"""

_LIMITS = [("pm25", 75), ("pm10", 150), ("so2", 50), ("no2", 80), ("co", 4), ("o3", 200)]

POLLUTANT_PROFILE_SQL = CLEANED_CTES + "\nUNION ALL\n".join(
    f"SELECT city, '{p}' AS pollutant, avg({p}) AS mean, least(avg({p}) / {lim}.0, 1.0) AS ratio "
    f"FROM cleaned GROUP BY city" for p, lim in _LIMITS)

MONTHLY_SCORE_SQL = CLEANED_CTES + f"""
SELECT city, month, {_r('avg(score)', 2)} AS score_mean FROM cleaned GROUP BY city, month
"""

RECENT_TREND_SQL = CLEANED_CTES + """
, ranked AS (
  SELECT city, obs_date, reading_id, aqi,
         row_number() OVER (PARTITION BY city ORDER BY obs_date DESC, reading_id DESC) AS rn
  FROM cleaned
)
SELECT city, CAST(count(*) OVER (PARTITION BY city) - rn + 1 AS INTEGER) AS position,
       obs_date, reading_id, aqi
FROM ranked WHERE rn <= 30
"""

LATEST_READING_SQL = CLEANED_CTES + """
SELECT city, reading_id, obs_date, pm25, pm10, so2, no2, co, o3, year, month FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY obs_date DESC, reading_id DESC) AS rn
  FROM cleaned) WHERE rn = 1
"""

CITY_YEAR_SUMMARY_SQL = CLEANED_CTES + f"""
SELECT city, year, count(*) AS readings, {_r('avg(aqi)', 2)} AS aqi_mean,
       {_r('avg(score)', 2)} AS score_mean, {_r(_GOOD, 1)} AS good_rate
FROM cleaned GROUP BY city, year
"""

SEASON_SUMMARY_SQL = CLEANED_CTES + f"""
SELECT city, season, count(*) AS readings, {_r('avg(aqi)', 2)} AS aqi_mean,
       {_r('avg(pm25)', 2)} AS pm25_mean, {_r('avg(o3)', 2)} AS o3_mean,
       {_r('avg(score)', 2)} AS score_mean
FROM cleaned GROUP BY city, season
"""

CITY_DASHBOARD_SQL = CLEANED_CTES + f"""
, hist AS (
  SELECT city, map(list(grade ORDER BY grade), list(n ORDER BY grade)) AS grade_counts
  FROM (SELECT city, grade, count(*) AS n FROM cleaned GROUP BY city, grade) GROUP BY city
)
SELECT c.city, count(*) AS readings, {_r('avg(aqi)', 1)} AS aqi_mean,
       {_r('avg(pm25)', 1)} AS pm25_mean, {_r('avg(score)', 1)} AS score_mean,
       {_r(_GOOD, 1)} AS good_rate, max(obs_date) AS latest_date,
       any_value(h.grade_counts) AS grade_counts
FROM cleaned c JOIN hist h ON h.city = c.city GROUP BY c.city
"""
