"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """The ``text`` of at most ``limit`` labelled documents with the columns of ``labels``, the same in every run.

    Only ids and labels are ordered (by a hash of the id); their number is bounded, so they are broadcast
    and no text moves.
    """
    chosen = labels.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), *labels.columns).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
