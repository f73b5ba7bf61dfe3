"""Approximate quartiles and medians against their rank-error promise, on whole tables."""

from __future__ import annotations

import numpy as np

from airscore.operators import cleaning
from airscore.plans import readings as jobs
from airscore.schema import MEASURES
from airscore.sources.tables import read_readings


def within_rank(values: np.ndarray, q: float, got: float) -> bool:
    """``got`` is a value of ``values`` whose rank is within 0.01 n of position q (n - 1)."""
    ordered = np.sort(values)
    n = len(ordered)
    ranks = np.nonzero(ordered == got)[0]
    return len(ranks) > 0 and np.min(np.abs(ranks - q * (n - 1))) <= max(1.0, 0.01 * n) + 1e-9


def test_approximate_funnel_keeps_its_promise(spark, small_tables):
    base = cleaning.complete_readings(read_readings(spark, small_tables)).select(*MEASURES).toPandas()
    funnel = sorted(jobs.approximate_outlier_funnel(spark, small_tables).collect(), key=lambda r: r.step)
    kept = base
    for r in funnel:
        assert r.rows_in == len(kept)
        col = kept[r.column_name].to_numpy()
        assert within_rank(col, 0.25, r.q1) and within_rank(col, 0.75, r.q3)
        assert r.lower == r.q1 - 1.5 * (r.q3 - r.q1) and r.upper == r.q3 + 1.5 * (r.q3 - r.q1)
        kept = kept[(kept[r.column_name] >= r.lower) & (kept[r.column_name] <= r.upper)]
        assert r.rows_out == len(kept)


def test_approximate_medians_keep_their_promise(spark, small_tables):
    cleaned = jobs.cleaned_readings(spark, small_tables).select("city", "aqi", "pm25").toPandas()
    for r in jobs.approximate_city_medians(spark, small_tables).collect():
        rows = cleaned[cleaned.city == r.city]
        assert r.readings == len(rows)
        assert within_rank(rows.aqi.to_numpy(), 0.5, r.aqi_median)
        assert within_rank(rows.pm25.to_numpy(), 0.5, r.pm25_median)
