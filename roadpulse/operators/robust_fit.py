"""Trends that single spikes and stuck readings can't bend: the median slope between a window's readings.

A window of n readings has about n squared / 2 pairs. They are counted, not built: for a slope m, the pairs with at most that
slope are those that change places when the readings are ordered by value - m * x instead of x, so one sort
counts them. A sample of pairs gives a range of slopes that holds the median; counts narrow it until the few
pairs within can be listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.window_metrics import KEY, windowed_points

#: Windows with so few readings compare all pairs at once.
SMALL = 200
#: So many pairs may be listed at the end.
LISTED = 50_000
_NEARLY_ZERO = 1e-12


def _out_of_order(order: np.ndarray, listed: bool = False) -> tuple[int, list[np.ndarray]]:
    """How many pairs of a permutation of 0, 1, ... are out of order and, if wanted, the larger and smaller numbers of each.

    Numbers that agree in all higher bits stand together. Among these, a number with a 1 before one with a 0 is out of order.
    """
    found, places, pairs = 0, np.arange(len(order)), [np.zeros((2, 0), dtype=np.int64)]
    for bit in range(max(len(order) - 1, 1).bit_length() - 1, -1, -1):
        ones = order >> bit & 1
        so_far = np.concatenate([[0], np.cumsum(ones)])
        start = order >> (bit + 1) << (bit + 1)
        before = so_far[:-1] - so_far[start]
        passed = before * (1 - ones)
        found += int(passed.sum())
        if listed:
            nth = np.arange(passed.sum()) - np.repeat(np.cumsum(passed) - passed, passed)
            larger = order[ones == 1][np.repeat(so_far[start], passed) + nth]
            pairs.append(np.stack([larger, np.repeat(order, passed)]))
        sorted_by_bit = np.empty_like(order)
        sorted_by_bit[(order >> bit << bit) + np.where(ones, before, places - start - before)] = order
        order = sorted_by_bit
    return found, np.concatenate(pairs, axis=1) if listed else pairs


class _Slopes:
    """Counts of the slopes between points, which are sorted by x and then by falling y."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        order = np.lexsort((-y, x))
        self.x, self.y = x[order], y[order]
        same = np.unique(self.x, return_counts=True)[1]
        self.pairs = (len(x) * (len(x) - 1) - int((same * (same - 1)).sum())) // 2

    def ranks(self, slope: float) -> np.ndarray:
        """Places of the points by what ``slope`` leaves of y; of equal rests the later x comes first."""
        n = len(self.x)
        rest = self.y - slope * self.x
        ranks = np.empty(n, dtype=np.int64)
        ranks[np.lexsort((-self.x, rest))] = np.arange(n)
        return ranks

    def at_most(self, slope: float) -> int:
        """How many pairs have at most that slope."""
        ranks = self.ranks(slope)
        # Points of one x are no pair. They lie by falling y, so each two of different y count as out of order.
        return _out_of_order(ranks)[0] - self._same_x(ranks)

    def _same_x(self, ranks: np.ndarray) -> int:
        again = self.x[1:] == self.x[:-1]
        if not again.any():
            return 0
        group = np.cumsum(np.append(True, ~again))
        # Numbering by group keeps pairs of different groups in order, so only pairs within a group are counted.
        alone = np.empty(len(ranks), dtype=np.int64)
        alone[np.lexsort((ranks, group))] = np.arange(len(ranks))
        return _out_of_order(alone)[0]

    def between(self, low: float, high: float) -> np.ndarray:
        """Slopes above ``low`` and up to ``high``: those of the pairs that change places between the two orders."""
        by_low, by_high = np.argsort(self.ranks(low)), np.argsort(self.ranks(high))
        i, j = by_high[_out_of_order(self.ranks(high)[by_low], listed=True)[1]]
        apart = self.x[i] != self.x[j]
        return (self.y[j] - self.y[i])[apart] / (self.x[j] - self.x[i])[apart]

    def median(self) -> float:
        """The middle slope, or the mean of the two middle ones."""
        ranks = [(self.pairs - 1) // 2, self.pairs // 2]
        reach = float(self.y.max() - self.y.min()) + 1.0  # x are whole seconds, so no slope is steeper
        rounding = 8 * np.finfo(float).eps * float(np.abs(self.y).max() + reach)
        low, high, below, upto = -reach, reach, 0, self.pairs
        i, j = np.random.default_rng(0).integers(0, len(self.x), (2, 2000))
        apart = self.x[i] != self.x[j]
        sample = (self.y[j] - self.y[i])[apart] / (self.x[j] - self.x[i])[apart]
        guesses = [*np.quantile(sample, [0.46, 0.54])] if len(sample) else []
        if len(sample):  # stuck readings give many equal slopes
            guesses += [np.median(sample) - rounding, np.median(sample) + rounding]
        while upto - below > LISTED and high - low > 2.5 * rounding:
            tried = guesses.pop() if guesses else (low + high) / 2
            if low < tried < high:
                count = self.at_most(tried)
                if count <= ranks[0]:
                    low, below = tried, count
                elif count > ranks[1]:
                    high, upto = tried, count
                else:  # the two middle slopes lie on both sides: they belong to neighbours in this order
                    order = np.argsort(self.ranks(tried))
                    run = np.diff(self.x[order])
                    near = np.diff(self.y[order])[run != 0] / run[run != 0]
                    return float(near[near <= tried].max() + near[near > tried].min()) / 2
        if high - low <= 2.5 * rounding:
            return (low + high) / 2 if abs(low + high) > 2 * rounding else 0.0
        slopes = np.sort(self.between(low, high))
        return float((slopes[ranks[0] - below] + slopes[ranks[1] - below]) / 2)

def median_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Median of the slopes between all points of different whole-numbered ``x``; 0 without such a pair."""
    if len(x) <= SMALL:
        first, second = np.triu_indices(len(x), 1)
        run = x[second] - x[first]
        apart = run != 0
        slopes = (y[second] - y[first])[apart] / run[apart]
        median = float(np.median(slopes)) if len(slopes) else 0.0
    else:
        slopes = _Slopes(x, y)
        median = slopes.median() if slopes.pairs else 0.0
    return 0.0 if abs(median) <= _NEARLY_ZERO else median


def robust_slopes(readings: DataFrame) -> DataFrame:
    """Per sensor and hourly window, ``records_count`` and ``robust_slope`` in cars per hour and second.

    The slope is the median over all pairs of valid readings in different seconds, repeated rows included, and 0 if
    there is no such pair. A window's readings, 16 bytes each, must fit in a task.
    """
    points = windowed_points(readings).groupBy(*KEY).agg(F.collect_list("x").alias("x"), F.collect_list("value").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            sizes = x.value_lengths().to_numpy()
            cuts = np.cumsum(sizes)[:-1]
            slopes = [median_slope(a, b) for a, b in zip(np.split(x.flatten().to_numpy(), cuts), np.split(y.flatten().to_numpy(), cuts))]
            yield pa.record_batch({**{k: batch.column(k) for k in KEY}, "records_count": sizes.astype(np.int64),
                                   "robust_slope": pa.array(slopes[:batch.num_rows], pa.float64())})

    return points.mapInArrow(run, "sensor_id long, window_start timestamp, window_end timestamp, records_count long, robust_slope double")
