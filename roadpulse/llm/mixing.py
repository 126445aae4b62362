"""Mix sources to target weights by thresholds on a hash, without sorting the documents.

Documents of a source are ordered by a hash of their id and text. Word counts are summed by source and leading
bits of the hash; running sums show in which bucket the source's budget ends. Only documents
of that bucket are split by the next bits, and so on to the last bit. A document is taken if its
hash lies below the threshold, so a smaller budget takes a subset of a larger one. Documents are taken whole: the
one at the threshold only if that brings the source nearer to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored

#: Bits of the hash that each histogram adds: 64 in all.
LEVELS = (13, 13, 13, 13, 12)
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size`` and ``target``.

    Sources by code point, null last, get ``weights`` in turn. They share the total by weight, but none
    gets more than ``max_repeats`` times its size; what is over is shared again among the others. The
    result is the least of that limit and weight times one common level, which running
    sums over the sources in the order of limit by weight find in one pass. The table has a row per
    source, the unit that weights are chosen for.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = Window.partitionBy().orderBy(F.col("source").isNull(), "source")
    full_first = Window.partitionBy().orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = full_first.rowsBetween(0, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(listed) - 1, F.lit(len(weights)))
    level = F.col("open_total") / F.col("open_weight")
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("open_total", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("open_weight", F.sum("weight").over(onward))
            # The first source that the level does not fill, and all after it, stay at that level.
            .withColumn("level", F.when(F.col("weight") * level <= F.col("limit"), level))
            .withColumn("level", F.first("level", ignorenulls=True).over(full_first.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size",
                    F.when(F.col("level").isNull(), F.col("limit"))
                    .otherwise(F.least("limit", F.col("weight") * F.col("level"))).alias("target")))


def _place() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per source, how its documents enter the mix.

    ``rounds`` times all of them, and once more those whose hash lies below ``threshold``; documents at
    the threshold itself, which are copies of one, have ``edge_left`` words to give.
    """
    sized = stored(docs.select("source", count_words("text").alias("size"), _place().alias("hash")), "mix-sizes")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(source_targets(sized, weights, max_repeats).withColumn("rounds", rounds.cast("long"))
                  .withColumn("budget", F.round("target").cast("long") - F.col("rounds") * F.col("source_size")),
                  "mix-targets")
    edge = plan.select(F.col("source").alias("edge_source"), F.lit(0).cast("long").alias("bucket"),
                       F.col("budget").alias("left"))
    shift = 64
    for bits in LEVELS:
        # Only the bucket where a source's budget ends is looked at more closely.
        same = F.col("source").eqNullSafe(F.col("edge_source"))
        if shift < 64:
            same &= F.shiftrightunsigned("hash", shift) == F.col("bucket")
        shift -= bits
        sums = (sized.join(edge, same).groupBy("source", F.shiftrightunsigned("hash", shift).alias("next"))
                .agg(F.sum("size").alias("words"), F.first("left").alias("left")))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("next"))
        edge = stored(sums.withColumn("below", so_far - F.col("words"))
                      .where("below <= left AND below + words > left")
                      .select(F.col("source").alias("edge_source"), F.col("next").alias("bucket"),
                              (F.col("left") - F.col("below")).alias("left")), "mix-edge")
    return plan.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "rounds", "budget",
        F.col("bucket").alias("threshold"), F.col("left").alias("edge_left"))


def _unsigned(name: str) -> Column:
    """Flips the sign bit, so that signed comparison follows the order of the buckets."""
    return F.col(name).bitwiseXOR(F.lit(-(1 << 63)))


def _numbered(copies: DataFrame) -> DataFrame:
    """Add ``_copy``, which numbers the rows of each source from 1: within the parts they lie in, then over the parts."""
    parts = stored(copies.withColumn("_part", F.spark_partition_id()), "mix-threshold")
    nth = F.row_number().over(Window.partitionBy("_source", "_part").orderBy(F.lit(0)))
    before = F.sum("count").over(Window.partitionBy("from").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.groupBy(F.col("_source").alias("from"), F.col("_part").alias("part")).count().withColumn("before", before)
    same = F.col("_source").eqNullSafe(F.col("from")) & (F.col("_part") == F.col("part"))
    return (parts.withColumn("_copy", nth).join(starts, same)
            .withColumn("_copy", F.col("_copy") + F.coalesce("before", F.lit(0))).drop("_part", "from", "part", "count", "before"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add how many words of each document the mix takes.

    Reads ``doc_id``, ``text`` and ``source`` and adds ``size``, ``source_size``, ``target`` (both of the source) and
    ``taken``, a multiple of ``size``. A target above the source's size takes all its documents once or more, and some once
    more. A source's taken words differ from its target by at most half a document.

    A null text has size 0 and nothing is taken from it; null is a source like any other, and so is a null ``doc_id``.
    Repeated rows share a hash; at the threshold, as many of them are taken as come nearest to the target. An empty
    table gives no rows. Input columns named like an added one are replaced; all others are kept.
    """
    plan = stored(mix_plan(docs, weights, max_repeats), "mix-plan")
    placed = docs.drop("size", "source_size", "target", "taken").withColumn("_hash", _place()) \
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
    at_threshold = F.coalesce(F.col("_hash") == F.col("threshold"), F.lit(False))
    below = F.when(F.col("threshold").isNull(), F.col("budget") > 0).otherwise(_unsigned("_hash") < _unsigned("threshold"))
    clear = placed.where(~at_threshold).withColumn("size", count_words("text")).withColumn("_more", below)
    copies = _numbered(placed.where(at_threshold).withColumn("size", count_words("text")))
    edge = copies.withColumn("_more", F.col("_copy") <= F.round(F.col("edge_left") / F.col("size"))).drop("_copy")
    return (clear.unionByName(edge)
            .withColumn("taken", (F.col("rounds") + F.col("_more").cast("long")) * F.col("size"))
            .select(*[c for c in docs.columns if c not in ("size", "source_size", "target", "taken")],
                    "size", "source_size", "target", "taken"))


def write_out_mix(mixed: DataFrame) -> DataFrame:
    """The mixed documents: each row of :func:`mix_sources` as often as it is taken, always whole.

    Column ``copy`` counts the repeats from 1. Rows that the mix leaves out go.
    """
    copies = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.drop("copy").where("taken > 0").withColumn("copy", F.explode(copies))
