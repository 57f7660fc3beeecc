"""Change points against an exhaustive search, and on series with planted shifts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from ledgerloom.plans.shifts import activity_change_points, change_points


def cheapest(counts, least, per_period):
    """The best split of a short series, out of all of them."""
    roots, n = np.sqrt(counts), len(counts)
    cost = per_period * np.mean(np.diff(roots) ** 2) / 2 * math.log(n)

    def search(start):
        """Cost and borders of the best split from ``start`` on."""
        found = (((roots[start:] - roots[start:].mean()) ** 2).sum(), [])
        for border in range(start + least, n - least + 1):
            rest, borders = search(border)
            own = roots[start:border]
            found = min(found, (((own - own.mean()) ** 2).sum() + cost + rest, [border, *borders]))
        return found

    return search(0)[1]


@pytest.mark.parametrize("seed", range(12))
def test_split_is_the_cheapest(seed):
    draw = np.random.default_rng(seed)
    counts = draw.poisson(np.repeat(draw.integers(0, 30, 4), 6)).astype(float)
    assert change_points(counts, least_days=4, period_cost=1.0) == cheapest(counts, 4, 1.0)


def test_planted_shifts_are_found():
    draw = np.random.default_rng(1)
    counts = np.concatenate([draw.poisson(level, days) for level, days in ((4, 100), (40, 80), (9, 200))]).astype(float)
    assert all(abs(a - b) <= 1 for a, b in zip(change_points(counts), [100, 180], strict=True))
    assert change_points(draw.poisson(5, 400).astype(float)) == []
    assert change_points(np.full(400, 3.0)) == change_points(np.arange(59.0)) == change_points(np.ones(1)) == []


def test_series_run_to_the_last_call_of_any_contract(spark):
    day = 17000
    calls = [("0xc", day + k) for k in range(50) for _ in range(8 + k % 2)]  # silent for the 60 days that follow
    calls += [("0xd", day + 109), ("0xe", day), (None, day), ("0xc", None)]
    tx = spark.createDataFrame([(to, d and d * 86400 + 5) for to, d in calls], "to_address string, block_timestamp long")
    listed = spark.createDataFrame([("0xc",), ("0xc",), ("0xd",), (None,)], "address string")
    (row,) = activity_change_points(tx, listed).collect()
    assert tuple(row) == ("0xc", dt.date(1970, 1, 1) + dt.timedelta(day + 50), 8.5, 0.0)
