"""Grades, livability levels and the two-model blend as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airscore.schema import FALLBACK_LEVEL, GRADE_SCORES, LEVELS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade_score(grade) -> Column:
    """Livability score of a supplied grade word, matched exactly.

    A padded word, an unknown word, an empty string or null gives null.
    """
    g = _col(grade)
    expr = None
    for word, score in GRADE_SCORES:
        expr = (F.when(g == word, F.lit(score)) if expr is None
                else expr.when(g == word, F.lit(score)))
    return expr.cast("int")


def _floor_level(score: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(5), F.floor(score / F.lit(20.0)).cast("int")))


def score_level(prediction) -> Column:
    """Level 0..5 of a score prediction by flooring score / 20.

    Levels floor and never round: 99.9 gives 4. Null or NaN gives null
    (``least`` and ``greatest`` would otherwise skip the null).
    """
    p = _col(prediction)
    return F.when(p.isNotNull() & ~F.isnan(p), _floor_level(p))


def clamped_score(prediction, low: float = 50.0, high: float = 100.0) -> Column:
    """Clamp a network prediction to ``low..high``; null or NaN stays null."""
    p = _col(prediction)
    return F.when(p.isNotNull() & ~F.isnan(p),
                  F.least(F.greatest(p, F.lit(float(low))), F.lit(float(high))))


def clamped_level(prediction, low: float = 50.0, high: float = 100.0) -> Column:
    """Level of a clamped network prediction; with the default clamp it is 2..5."""
    return score_level(clamped_score(prediction, low, high))


def blend_score(rf_level, nn_level, rf_weight: int = 16, nn_weight: int = 4) -> Column:
    """Blend of the two level scores, 0.8 x 20 rf + 0.2 x 20 nn, as an integer.

    It blends bucketed levels, not raw predictions; either null gives null.
    """
    r, n = _col(rf_level), _col(nn_level)
    return F.when(r.isNotNull() & n.isNotNull(),
                  (r * F.lit(rf_weight) + n * F.lit(nn_weight)).cast("int"))


def blend_level(score) -> Column:
    """Level of a blended integer score: score div 20, limited to 0..5."""
    s = _col(score)
    return F.when(s.isNotNull(),
                  F.greatest(F.lit(0), F.least(F.lit(5), F.floor(s / F.lit(20)).cast("int"))))


def _level_map() -> Column:
    pairs = []
    for level, word, score, colour, advice in LEVELS:
        pairs += [F.lit(level), F.struct(
            F.lit(word).alias("level_grade"), F.lit(score).alias("level_score"),
            F.lit(colour).alias("colour"), F.lit(advice).alias("advice"))]
    return F.create_map(*pairs)


def level_attributes(level) -> Column:
    """Struct of grade word, score, colour and advice for a level.

    A null level gives a null struct; a level outside 0..5 shows the
    attributes of the fallback level 3.
    """
    lv = _col(level)
    key = F.when(lv.between(0, 5), lv).otherwise(F.lit(FALLBACK_LEVEL))
    return F.when(lv.isNotNull(), F.element_at(_level_map(), key))


def level_grade_word(level, unknown: str | None = None) -> Column:
    """Grade word of a level; ``unknown`` when the level is null."""
    word = level_attributes(level).getField("level_grade")
    return word if unknown is None else F.coalesce(word, F.lit(unknown))
