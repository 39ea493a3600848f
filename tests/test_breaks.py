from itertools import combinations

import numpy as np
import pytest

from quarry.operators.breaks import segments
from quarry.plans.feed import feed_metric_breaks
from tests.conftest import data_root


def cost(values, edges):
    penalty = 3 * np.log(len(values)) * np.sum(np.diff(values) ** 2) / (2 * (len(values) - 1))
    parts = [values[a:b] for a, b in zip(edges, edges[1:])]
    return sum(np.sum((p - np.polyval(np.polyfit(range(len(p)), p, 1), range(len(p)))) ** 2) for p in parts) + penalty * (len(parts) - 1)


@pytest.mark.parametrize("seed", range(12))
def test_equals_trying_all_cuts(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(7, 32))
    values = rng.normal(size=n) + 4 * (np.arange(n) > n // 2) * (seed % 3) + 0.5 * np.arange(n) * (seed % 2)
    ways = [[0, *cuts, n] for k in range(n // 7) for cuts in combinations(range(7, n - 6), k) if min(np.diff([0, *cuts, n])) >= 7] or [[0, n]]
    found = segments(values)
    assert [a for a, _ in found] + [n] == min(ways, key=lambda edges: cost(values, edges))


def test_planted_breaks_and_flat_series():
    rng = np.random.default_rng(1)
    noise = rng.normal(size=90)
    assert segments(noise) == segments(np.zeros(90)) == segments(np.arange(90) * 3.0) == [(0, 90)]
    assert segments(noise + 20 * (np.arange(90) >= 40)) == [(0, 40), (40, 90)]
    assert segments(np.zeros(0)) == [(0, 0)] and segments(np.array([1.0, 9.0])) == [(0, 2)]


def test_feed_metrics_are_covered_without_gaps(spark):
    rows = sorted(feed_metric_breaks(spark, f"{data_root()}/odd").collect())
    assert {r.metric for r in rows} == {"users", "views", "likes", "ctr"}
    for a, b in zip(rows, rows[1:]):
        if (a.os, a.metric) == (b.os, b.metric):
            assert (b.start_date - a.end_date).days == 1
    assert len({min(r.start_date for r in rows if r.os == os) for os in {r.os for r in rows}}) == 1
