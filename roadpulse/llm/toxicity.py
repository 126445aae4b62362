"""Severity of toxic text by cumulative-link ordinal regression on sparse text features.

One weight per feature is shared by all grades; ordered thresholds cut the weighted sum into grades:
P(grade >= k) = sigmoid(score - threshold_k). Features are words and word beginnings, so that
inflected and compound forms count. The expected severity is the sum of these probabilities.

Labels say only whether a document is toxic. Grades 1 to 3 of toxic training documents follow from how
many of the words that mark toxic documents they have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.sampling import training_sample
from roadpulse.llm.words import slices

GRADES = 3
STEMS = (4, 5, 6)
#: How clearly a feature must mark toxic documents: log ratio of its shares times the root of its count.
MIN_GAIN = 6.0
_WORD = re.compile(r"\w+")


@dataclass
class SeverityModel:
    """Feature weights and ascending thresholds."""

    weights: dict[str, float]
    thresholds: list[float]

    def severity(self, text: str) -> tuple[float, float]:
        """Expected grade of ``text``, and the probability that it is toxic at all."""
        score = sum(self.weights[f] for f in features(text) & self.weights.keys())
        above = [1 / (1 + np.exp(min(t - score, 700.0))) for t in self.thresholds]
        return (float(sum(above)), float(above[0])) if above else (0.0, 0.0)


def features(text: str) -> set[str]:
    """The distinct words of ``text`` in lower case, and their beginnings marked by a star."""
    words = set(_WORD.findall(text.lower()))
    return words.union(f"{w[:n]}*" for w in words if len(w) >= STEMS[0] for n in STEMS)


def fit_thresholds(x: np.ndarray, grade: np.ndarray, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model with logistic link, by gradient steps with momentum."""
    n, k = len(x), int(grade.max())
    reached = grade[:, None] >= np.arange(1, k + 1)
    share = reached.mean(axis=0).clip(1e-4, 1 - 1e-4)
    cut, w = np.log(1 / share - 1), np.zeros(x.shape[1])
    moments = [np.zeros(len(w) + k), np.zeros(len(w) + k)]
    for step in range(1, steps + 1):
        z = np.c_[np.full(n, 40.0), (x @ w.astype(x.dtype))[:, None] - cut, np.full(n, -40.0)]
        p = 1 / (1 + np.exp(-z.clip(-40, 40)))
        row = np.arange(n)
        upper, lower = p[row, grade], p[row, grade + 1]
        likely = (upper - lower).clip(1e-12)
        d_upper, d_lower = upper * (1 - upper) / likely, -lower * (1 - lower) / likely
        by_cut = np.zeros((n, k + 2))
        by_cut[row, grade] -= d_upper
        by_cut[row, grade + 1] -= d_lower
        slope = np.r_[x.T @ (d_upper + d_lower).astype(x.dtype) / n - decay * w, by_cut[:, 1:-1].sum(axis=0) / n]
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope ** 2
        move = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        w, cut = w + move[:len(w)], np.maximum.accumulate(cut + move[len(w):] + 1e-6 * np.arange(k))
    return w, cut


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, n_features: int = 1000) -> SeverityModel:
    """Fit on at most ``max_labelled`` labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1; nulls are ignored).

    Spark counts the features and keeps the ``n_features`` that best tell toxic documents apart; the fit itself
    sees only these. Without both kinds of document the model finds nothing toxic.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    sample = training_sample(docs, known, max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(features(text or ""))
            names = list(seen[True].keys() | seen[False].keys())
            yield pa.record_batch({"feature": pa.array(names, pa.string()),
                                   "bad": pa.array([seen[True][f] for f in names], pa.int64()),
                                   "good": pa.array([seen[False][f] for f in names], pa.int64())})

    total = {r.toxic: r["count"] for r in known.join(sample.select("doc_id").distinct(), "doc_id", "left_semi")
             .groupBy("toxic").count().collect()}
    if len(total) < 2:
        return SeverityModel({}, [])
    bad, good = (F.col("bad") + 0.5) / (total[True] + 1), (F.col("good") + 0.5) / (total[False] + 1)
    gain = F.sqrt(F.col("bad") + F.col("good")) * F.log(bad / good)
    chosen = (sample.select("text", "toxic").mapInArrow(count, "feature string, bad long, good long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .select("feature", gain.alias("gain"), (bad > 10 * good).alias("marks")).where(F.col("gain") > MIN_GAIN)
              .orderBy(F.desc("gain"), "feature").limit(n_features).collect())
    if not chosen:
        return SeverityModel({}, [])
    place = {r.feature: i for i, r in enumerate(chosen)}
    marks = np.array([r.marks for r in chosen], dtype=bool)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted(place[f] for f in features(t or "") & place.keys()) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"toxic": batch.column("toxic"), "found": pa.array(found, pa.list_(pa.int32()))})

    rows = sample.select("text", "toxic").mapInArrow(present, "toxic boolean, found array<int>").collect()
    x = np.zeros((len(rows), len(place)), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, row.found] = 1
    toxic = np.array([r.toxic for r in rows])
    hits = x @ marks
    cuts = np.quantile(hits[toxic], [i / GRADES for i in range(1, GRADES)])
    grade = np.where(toxic, 1 + (hits[:, None] > cuts).sum(axis=1), 0)
    weights, thresholds = fit_thresholds(x, grade)
    return SeverityModel(dict(zip(place, weights.tolist())), thresholds.tolist())


def add_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 3), ``p_toxic`` and ``toxic`` (at least as likely as not) by each ``text``.

    Each row is judged alone, so repeated rows get equal results and an empty table stays empty. A null or
    empty text has no features. Input columns named like an added one are replaced; all others are kept.
    """
    rest = docs.drop("severity", "p_toxic")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            judged = [model.severity(t or "") for t in batch.column("text").to_pylist()]
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names} | {
                "severity": pa.array([s for s, _ in judged], pa.float64()),
                "p_toxic": pa.array([p for _, p in judged], pa.float64())})

    return rest.mapInArrow(run, f"{fields}, severity double, p_toxic double").withColumn("toxic", F.col("p_toxic") >= 0.5)
