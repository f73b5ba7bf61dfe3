"""Column expressions: every function takes and returns a ``Column``."""

from airscore.functions.dates import is_valid_date, parse_obs_date, season_of_month
from airscore.functions.grades import (
    blend_level,
    blend_score,
    clamped_level,
    clamped_score,
    grade_score,
    level_attributes,
    score_level,
)
from airscore.functions.numeric import is_missing, nan_to_null, round_half_even

__all__ = [
    "blend_level", "blend_score", "clamped_level", "clamped_score", "grade_score",
    "is_missing", "is_valid_date", "level_attributes", "nan_to_null", "parse_obs_date",
    "round_half_even", "score_level", "season_of_month",
]
