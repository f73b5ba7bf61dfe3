"""Gaps, episodes and versions against day-by-day versions in plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from conftest import reading, readings_df

from airscore.operators import history, series

DAY = date(2020, 1, 1)
NAN = float("nan")


@pytest.fixture(scope="module")
def rows():
    """Made-up readings of four stations in two cities, with gaps, faults and later versions."""
    rng = random.Random(8)
    found = []
    for i in range(400):
        station = rng.choice(["1A", "2A", "3A", "4A"])
        day = DAY + timedelta(days=int(rng.triangular(0, 120)))
        found.append(reading(
            i, city=rng.choice([" 甲市", "甲市"]) if station < "3A" else "乙市　", station=station, obs_date=str(day),
            aqi=rng.choice([None, NAN, *[float(rng.randint(100, 300)) for _ in range(9)]]),
            so2=rng.choice([-999.0, None, 5.0, 8.0, 20.0]),
            loaded_at=datetime(2020, 1, 2) + timedelta(days=rng.randint(0, 200))))
    return found


def winners(rows, until=datetime.max):
    """{(station, day): row} of the newest versions that had landed by then."""
    best = {}
    for r in rows:
        key = r[2], date.fromisoformat(r[3])
        if r[12] <= until and (key not in best or (r[12], r[0]) > (best[key][12], best[key][0])):
            best[key] = r
    return best


def usable(value):
    return value is not None and value == value and value >= 0


def test_gaps_are_filled_like_day_by_day(spark, rows):
    best, want = winners(rows), {}
    for station in {s for s, _ in best}:
        days = sorted(d for s, d in best if s == station)
        for n in range((days[-1] - days[0]).days + 1):
            day = days[0] + timedelta(days=n)
            city = best[station, max(d for d in days if d <= day)][1].strip()
            values, filled = [], []
            for name, at in (("aqi", 5), ("so2", 8)):
                good = {d: best[station, d][at] for d in days if usable(best[station, d][at])}
                value = good.get(day)
                before, after = [d for d in good if d < day], [d for d in good if d > day]
                if value is None and before and after and (min(after) - max(before)).days <= 4:
                    a, b = max(before), min(after)
                    value = good[a] + (good[b] - good[a]) * (day - a).days / (b - a).days
                    filled.append(name)
                values.append(None if value is None else round(value, 9))
            want[station, day] = (city, day in days, *values, filled)
    got = {}
    for r in series.gap_filled_readings(readings_df(spark, rows)).collect():
        values = [None if v is None else round(v, 9) for v in (r.aqi, r.so2)]
        got[r.station, r.obs_date] = (r.city, r.observed, *values, [f for f in r.filled if f in ("aqi", "so2")])
    assert got == want


def test_city_episodes_count_like_day_by_day(spark, rows):
    bad = {(r[1].strip(), s, d): r[5] for (s, d), r in winners(rows).items() if usable(r[5]) and r[5] > 150}
    one = timedelta(days=1)
    paired = {k: v for k, v in bad.items() if (*k[:2], k[2] - one) in bad or (*k[:2], k[2] + one) in bad}
    want = []
    for city in {c for c, *_ in paired}:
        days = sorted({d for c, _, d in paired if c == city})
        starts = [d for d in days if d - one not in days]
        for start, until in zip(starts, [*starts[1:], date.max]):
            here = {k: v for k, v in paired.items() if k[0] == city and start <= k[2] < until}
            last = max(d for *_, d in here)
            want.append((city, start, last, (last - start).days + 1, len({s for _, s, _ in here}), max(here.values())))
    assert len(want) > 5
    assert sorted(map(tuple, series.city_pollution_episodes(readings_df(spark, rows)).collect())) == sorted(want)


def test_what_was_known_at_any_time(spark, rows):
    kept = history.reading_history(readings_df(spark, rows + rows[:50])).cache()
    for days in (0, 40, 90, 300):
        moment = datetime(2020, 1, 2) + timedelta(days=days)
        got = {(r.station, r.obs_date): r.reading_id for r in history.known_at(kept, moment).collect()}
        assert got == {key: r[0] for key, r in winners(rows, moment).items()}
    kept.unpersist()
