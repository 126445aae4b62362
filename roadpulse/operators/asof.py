"""As-of join: each row with what was known last before it, without ordering the whole history of a key in one task.

Rows and facts are ordered within a time bucket only. What a bucket needs from earlier ones is a single fact, its
opening state, found by carrying the last fact of each bucket along the short list of a key's buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucket(time: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def last_known_before(rows: DataFrame, facts: DataFrame, key: str, time: str, known_from: str,
                      order: Sequence[str] = (), bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``known``: the fact of the same ``key`` with the greatest ``known_from`` before the row's ``time``.

    ``known`` is a struct of the other columns of ``facts``, null if nothing was known yet. A fact at that very instant
    doesn't count. Of facts with the same ``known_from``, the one greatest by ``order`` holds. Every row of ``rows`` stays,
    also repeated ones and those without a key or time, for which nothing is known.
    """
    told = [c for c in facts.columns if c != key]
    ranked = F.struct(known_from, *order, *[c for c in told if c != known_from and c not in order])
    best = (facts.where(F.col(key).isNotNull() & F.col(known_from).isNotNull())
            .groupBy(key, known_from).agg(F.max(ranked).alias("known"))
            .select(F.col(key).alias("_k"), _bucket(known_from, bucket_seconds).alias("_b"),
                    F.unix_micros(known_from).alias("_t"), "known"))
    placed = rows.select(F.col(key).alias("_k"), _bucket(time, bucket_seconds).alias("_b"),
                         F.unix_micros(time).alias("_t"), F.struct(*rows.columns).alias("row"))

    # The state with which each bucket opens, for buckets that hold rows.
    closing = best.groupBy("_k", "_b").agg(F.max_by("known", "_t").alias("known"))
    wanted = placed.where("_k IS NOT NULL AND _b IS NOT NULL").select("_k", "_b").distinct()
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    opening = (wanted.join(closing, ["_k", "_b"], "full_outer")
               .withColumn("known", F.last("known", ignorenulls=True).over(earlier)).where("known IS NOT NULL")
               .withColumn("_t", F.lit(None).cast("long")))

    told_so_far = Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), F.col("row").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = placed.unionByName(best, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    known = F.when(F.col("_k").isNotNull() & F.col("_t").isNotNull(), F.last("known", ignorenulls=True).over(told_so_far))
    return events.withColumn("known", known).where("row IS NOT NULL").select("row.*", "known")
