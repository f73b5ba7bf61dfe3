"""Observation-day parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airscore.schema import SEASONS, WINTER

# Accepted shapes of the observation-day text; year 0000 is not a year.
ISO_DAY = r"^(?!0000)\d{4}-\d{2}-\d{2}$"
SLASH_DAY = r"^(?!0000)\d{4}/\d{1,2}/\d{1,2}$"
ISO_MIDNIGHT = r"^(?!0000)\d{4}-\d{2}-\d{2} 00:00:00$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_obs_date(text) -> Column:
    """Parse day text into a date; null for any other text or an impossible day.

    Accepted: ``2019-03-04``, ``2019/3/4`` (one or two digit month and day) and
    ``2019-03-04 00:00:00``. Month 13, February 30 and year 0000 give null.
    The regular expressions pin the shape; ``try_to_date`` rejects impossible
    calendar days without raising under ANSI mode.
    """
    t = _col(text)
    return (
        F.when(t.rlike(ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(SLASH_DAY), F.try_to_date(t, "yyyy/M/d"))
        .when(t.rlike(ISO_MIDNIGHT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    )


def is_valid_date(text) -> Column:
    """True when ``parse_obs_date`` finds a date, false otherwise (never null)."""
    return F.coalesce(parse_obs_date(text).isNotNull(), F.lit(False))


def season_of_month(month) -> Column:
    """Season label of a month: spring 3-5, summer 6-8, autumn 9-11, else winter.

    A null month gives a null season.
    """
    m = _col(month)
    expr = None
    for name, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(m.isNotNull(), expr.otherwise(F.lit(WINTER)))


def day_start_utc(day) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86400))
