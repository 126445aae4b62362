"""Allow and block lists for web addresses: a Bloom filter first, an exact hash join for possible hits.

A rule names a host and the start of a path, such as ``example.org/es/``, and covers the host's
subdomains. Its key is the host, a slash-led path and nothing else, so an address fits a rule exactly
if one of its own (host ending, path beginning) pairs equals the rule's key. Only the shapes that
occur in the list are tried: how many labels the host has, and how long the path is.

The filter is blocked: all bits of a key lie in one 64-bit word, so a test reads a single word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_RULE = 16
PROBES = 4
PART_WORDS = 4096
#: 32 MB; longer lists share the words, and the exact join drops the extra possible hits.
MAX_WORDS = 1 << 22


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; else empty."""
    return _ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _key(host: Column, path: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path"))


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The word of the filter that holds a key's bits, and these bits."""
    h = F.xxhash64(key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(PROBES)]
    return F.pmod(F.shiftrightunsigned(h, 6 * PROBES), F.lit(words)), reduce(Column.bitwiseOR, bits)


def bloom_filter(keys: DataFrame, words: int) -> Column:
    """A filter over the column ``key`` as one array of 64-bit words, a constant to the query that uses it."""
    at, bits = _word_and_bits(F.col("key"), words)
    filled = keys.select(at.alias("at"), bits.alias("bits")).unionByName(
        keys.sparkSession.range(words).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("bits")))

    def in_order(place: Column, content: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(place.alias("at"), content))), lambda w: w[content])

    # The words are put in order in parts, and then the parts.
    parts = (filled.groupBy("at").agg(F.bit_or("bits").alias("bits")).groupBy(F.floor(F.col("at") / PART_WORDS).alias("part"))
             .agg(in_order(F.col("at"), "bits").alias("words")))
    return parts.agg(F.flatten(in_order(F.col("part"), "words"))).scalar()


def might_contain(bloom: Column, words: int, key: Column) -> Column:
    """False only for keys that the filter's list does not have."""
    at, bits = _word_and_bits(key, words)
    return F.get(bloom, at.cast("int")).bitwiseAND(bits) == bits


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row by its ``url``.

    ``rules`` has ``host``, ``path`` (from its first slash) and ``verdict``; rows with a null host or path are ignored,
    and of equal rules the first by verdict holds. The longest fitting rule decides. Without one, ``rule``
    is null and the verdict is ``otherwise``, as it is for a null address or one without ``://``, whose host and
    path are empty.

    Repeated rows get equal results and an empty table stays empty. Input columns named like an added one
    are replaced; all others are kept.
    """
    listed = (rules.where("host IS NOT NULL AND path IS NOT NULL")
              .groupBy(_ascii_lower(F.col("host")).alias("host"), "path").agg(F.min("verdict").alias("verdict")))
    judged = (pages.drop("host", "path", "rule", "verdict")
              .withColumn("host", F.coalesce(url_host("url"), F.lit("")))
              .withColumn("path", F.coalesce(url_path("url"), F.lit(""))))
    words = min(MAX_WORDS, listed.count() * BITS_PER_RULE // 64 + 1)
    bloom = bloom_filter(listed.select(_key(F.col("host"), F.col("path")).alias("key")), words)
    shapes = listed.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("length")).distinct()
    tried = [_key(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.length))
             for s in shapes.sort("labels", "length").collect()]
    if not tried:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(otherwise))
    possible = (judged.select("host", "path", F.explode(F.array(*tried)).alias("key"))
                .where(might_contain(bloom, words, F.col("key"))).distinct())
    rule = F.concat("key.host", "key.path")
    exact = possible.join(listed.select(_key(F.col("host"), F.col("path")).alias("key"), "verdict"), "key")
    best = exact.groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))
    return (judged.join(best, ["host", "path"], "left")
            .withColumn("rule", F.col("best.rule"))
            .withColumn("verdict", F.coalesce("best.verdict", F.lit(otherwise))).drop("best"))
