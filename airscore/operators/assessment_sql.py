"""DuckDB statements of the level, blend and stand-in verdict operators."""

from airscore.operators.cleaning_sql import CLEANED_CTES

RF = "(115.0 - aqi * 3.0 / 4.0)"
NN = "(120.0 - pm25)"


def _level(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL "
            f"ELSE CAST(greatest(0, least(5, floor({x} / 20.0))) AS INTEGER) END")


def _clamp(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL ELSE least(greatest({x}, 50.0), 100.0) END"


_BLEND = "CAST(16 * rf_level + 4 * nn_level AS INTEGER)"
_BLEND_LEVEL = "CAST(greatest(0, least(5, floor(blend_score / 20.0))) AS INTEGER)"

SCORE_LEVEL_SQL = CLEANED_CTES + f"""
SELECT reading_id, {RF} AS rf_prediction, {_level(RF)} AS level FROM cleaned
"""

CLAMPED_LEVEL_SQL = CLEANED_CTES + f"""
SELECT reading_id, {NN} AS nn_prediction, {_clamp(NN)} AS clamped, {_level(_clamp(NN))} AS level
FROM cleaned
"""

ENSEMBLE_BLEND_SQL = CLEANED_CTES + f"""
SELECT reading_id, rf_level, nn_level, blend_score, {_BLEND_LEVEL} AS blend_level FROM (
  SELECT reading_id, rf_level, nn_level, {_BLEND} AS blend_score FROM (
    SELECT reading_id, {_level(RF)} AS rf_level, {_level(_clamp(NN))} AS nn_level FROM cleaned))
"""

LEVELS_VALUES = """
levels(level, level_grade, level_score, colour, advice) AS (VALUES
  (5, '优', 100, '#00FF00', '非常适宜'), (4, '良', 80, '#90EE90', '适宜居住'),
  (3, '轻度污染', 60, '#FFD700', '一般适宜'), (2, '中度污染', 40, '#FF8C00', '不太适宜'),
  (1, '重度污染', 20, '#FF0000', '不建议居住'), (0, '严重污染', 0, '#8B4513', '不建议居住'))
"""

LEVEL_LOOKUP_SQL = CLEANED_CTES + ", " + LEVELS_VALUES + f"""
SELECT c.reading_id, c.level, l.level_grade, CAST(l.level_score AS INTEGER) AS level_score,
       l.colour, l.advice
FROM (SELECT reading_id, {_level(RF)} AS level FROM cleaned) c
LEFT JOIN levels l ON l.level = c.level
"""

CITY_ASSESSMENT_STANDIN_SQL = CLEANED_CTES + ", " + LEVELS_VALUES + f"""
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY obs_date DESC, reading_id DESC) AS rn
    FROM cleaned) WHERE rn = 1
), scored AS (
  SELECT city, obs_date, reading_id, {RF} AS rf_prediction, {NN} AS nn_prediction,
         {_level(RF)} AS rf_level, {_level(_clamp(NN))} AS nn_level
  FROM latest
), blended AS (
  SELECT *, {_BLEND} AS blend_score FROM scored
)
SELECT b.city, b.obs_date, b.reading_id, b.rf_prediction, b.nn_prediction, b.rf_level, b.nn_level,
       b.blend_score, {_BLEND_LEVEL} AS blend_level, l.level_grade AS blend_grade, l.advice
FROM blended b LEFT JOIN levels l ON l.level = {_BLEND_LEVEL}
"""
