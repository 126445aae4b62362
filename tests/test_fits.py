"""Robust and adaptive fits against plain searches over made-up readings."""

import itertools
import time
from datetime import datetime, timezone

import numpy as np
import pytest

from roadpulse.operators import robust_fit
from roadpulse.operators.robust_fit import median_slope

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("listed", [3, 50_000])
def test_median_slope_equals_all_pairs(monkeypatch, listed):
    monkeypatch.setattr(robust_fit, "LISTED", listed)
    pick = np.random.default_rng(listed)
    for trial in range(200):
        n = pick.integers(1, 50)
        x = pick.integers(0, pick.choice([2, 10, 3600]), n).astype(float)
        y = [np.round(pick.standard_normal(n) * 100, 1), pick.integers(0, 3, n) * 1.0, np.full(n, 5.0), 3 * x + 1][trial % 4]
        slopes = [(y[j] - y[i]) / (x[j] - x[i]) for i, j in itertools.combinations(range(n), 2) if x[i] != x[j]]
        want = float(np.median(slopes)) if slopes else 0.0
        for small in (0, 10**6):
            monkeypatch.setattr(robust_fit, "SMALL", small)
            assert median_slope(x, y) == pytest.approx(want, abs=1e-10)


def test_large_windows_take_little_more_than_sorting():
    x = np.random.default_rng(1).integers(0, 3600, 200_000).astype(float)
    start = time.process_time()
    assert median_slope(x, np.round(x / 4 + np.sin(x) * 50, 1)) == pytest.approx(0.25, abs=0.01)
    assert time.process_time() - start < 30


def _plain_cut(hours):
    """Best cut of one sensor's readings by trying all; each hour is a list of (second, value)."""
    def error(points):
        x, y = np.array(points).T
        slope = 0.0 if np.ptp(x) == 0 else ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
        return (((y - y.mean()) - slope * (x - x.mean())) ** 2).sum()

    n = sum(map(len, hours))
    cost = 3 * np.log(n) * max(sum(map(error, hours)) / n, 0.01)
    options = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(hours)), k) for k in range(len(hours))):
        runs = list(itertools.pairwise([0, *cuts, len(hours)]))
        options.append((sum(error(sum(hours[a:b], [])) for a, b in runs) + cost * len(runs), runs))
    least = min(total for total, _ in options)
    return min((len(runs), [a - b for a, b in runs], runs) for total, runs in options if total <= least * (1 + 1e-9))[2]
