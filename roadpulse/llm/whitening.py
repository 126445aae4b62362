"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Spark collects the different vectors, their sums and their covariance. The leading eigenvalues are then found by
slicing the spectrum. In the factorisation of the covariance less a shift into L D L-transposed, the negative
entries of D count the eigenvalues below the shift. Halving a range by such counts isolates each eigenvalue, Rayleigh
quotient iteration refines it with cubic convergence, and counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored

SCALE = 64
OFFSET = 1_000_000
_ADDED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``: the negative pivots of its factorisation."""
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(initial=0), np.finfo(float).tiny)
    below = 0
    for i in range(len(left)):
        pivot = left[i, i] if abs(left[i, i]) > tiny else -tiny
        below += pivot < 0
        column = left[i + 1:, i].copy()
        left[i + 1:, i + 1:] -= np.outer(column / pivot, column)
    return below


def _refine(matrix: np.ndarray, value: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the vectors already ``found``."""
    scale = np.abs(matrix).max()
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    shift = value
    for step in range(30):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # the first two steps stay at the isolated value, so that they can't leave for another one
            shift = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - shift * vector) <= 4 * np.finfo(float).eps * len(matrix) * scale:
                break
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += np.finfo(float).eps * scale
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    vector -= found.T @ (found @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, and their unit vectors as rows; those without variance are left out."""
    size = len(covariance)
    reach = np.abs(covariance).sum(axis=1).max(initial=0)
    slack = 1e-13 * size * reach
    values: list[float] = []
    vectors = np.zeros((0, size))
    for rank in range(min(most, size) if reach else 0):
        above = size - rank - 1  # so many eigenvalues are smaller than the wanted one
        low, high, below_low, below_high = -slack, reach + slack, 0, size
        # If the iteration goes to a neighbour, it starts again from a narrower range.
        for width in (1e-3, 1e-6, 1e-9, 0.0):
            while high - low > slack and (below_low < above or below_high > above + 1 or high - low > width * high):
                middle = (low + high) / 2
                below = count_below(covariance, middle)
                if below > above:
                    high, below_high = middle, below
                else:
                    low, below_low = middle, below
            if high <= 1e-12 * reach:
                return np.array(values), vectors
            value, vector = _refine(covariance, (low + high) / 2, vectors, rank)
            if low - slack <= value <= high + slack:
                break
        if not count_below(covariance, value - 2 * slack) <= above < count_below(covariance, value + 2 * slack):
            raise ArithmeticError(f"eigenvalue {rank + 1} of the covariance can't be certified")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return x.flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, add: callable, size: int) -> np.ndarray:
    """Sum of ``add`` over the vectors, as one partial sum for each task, which Spark adds up by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                total += add(_matrix(batch.slice(at, 4096)))
        yield pa.record_batch({"place": np.arange(size), "part": total})

    sums = vectors.mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
    result = np.zeros(size)
    for row in sums.collect():  # one number for each pair of dimensions
        result[row.place] = row.total
    return result


def _deviations(x: np.ndarray, sums: list[int], n: int) -> pa.Array:
    """Sum over dimensions of ``(n * x - S)`` squared, exactly; null if it exceeds 64 bits."""
    reach = max((int(np.abs(x).max(initial=0)) * n + max(map(abs, sums), default=0)), 1)
    if reach < 1 << 62:
        apart = n * x - np.array(sums, dtype=np.int64)
        if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 1 << 63:
            return pa.array((apart * apart).sum(axis=1))
    exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
    return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project each ``embedding`` on the leading principal components and scale these to unit variance.

    Entries are first rounded down to steps of 1/64 and shifted to whole numbers x. Means and covariance weigh each different
    x once, however often it occurs. Returns the columns of ``embeddings`` but ``embedding``, once for each component:
    ``component`` from 1 by falling variance; ``n``, the number of different vectors; ``deviation``, the squared distance from
    their mean times n squared (null if it exceeds 64 bits); ``whitened``; ``explained``, the component's share of the
    variance; and ``identity_error``, by how much the covariance of ``whitened`` over the different vectors departs from
    the identity at most. Components without variance are left out, so equal vectors, a single one or none give no rows.

    Rows whose vector is null, empty, or has null or non-finite entries are dropped, and so are those of another
    length than most different vectors have. Input columns named like an added one are replaced.
    """
    spark = embeddings.sparkSession
    names = [c.split()[0] for c in _ADDED.split(", ")]
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    rows = (embeddings.drop(*names, "x").where((F.size("embedding") > 0) & F.coalesce(usable, F.lit(False)))
            .withColumn("x", steps).drop("embedding"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kept = [f for f in rows.schema.fields if f.name != "x"]
    schema = ", ".join([*[f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept], _ADDED])
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths
    fit = distinct.where(F.size("x") == size)
    sums = [int(s) for s in fit.select(*[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(size)]).first()]
    middle = np.array([s // n for s in sums])
    rest = np.array([s % n / n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest

    covariance = _total(fit, lambda x: (centred(x).T @ centred(x)).ravel(), size * size).reshape(size, size) / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    projection = (vectors / np.sqrt(values)[:, None]).T
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)

    def square(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ projection
        return (white.T @ white).ravel()

    error = float(np.abs(_total(fit, square, k * k).reshape(k, k) / n - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                x = _matrix(batch)
                times = np.repeat(np.arange(len(x)), k)
                yield pa.record_batch({
                    **{f.name: batch.column(f.name).take(pa.array(times)) for f in kept},
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": np.full(len(times), n),
                    "deviation": _deviations(x, sums, n).take(pa.array(times)), "whitened": (centred(x) @ projection).ravel(),
                    "explained": np.tile(explained, len(x)), "identity_error": np.full(len(times), error)})

    return rows.where(F.size("x") == size).mapInArrow(project, schema)
