"""Near-duplicate documents by a MinHash forest and exact Jaccard similarity of word shingles.

1. Copies of a text collapse to one. Each text gets a sequence of MinHash values for each of ``trees`` prefix trees.
2. In each tree texts are sorted by their sequences, so that a text stands beside those with which it shares the longest
   beginning. Neighbours are candidates however short that beginning is, down to the length at which a pair at the
   threshold meets in some tree with the wanted recall. Crowded places are thus told apart by long beginnings.
3. Candidates whose MinHash values differ too much for the threshold are dropped. What still hangs together forms a
   cluster. Its texts meet in tasks of bounded size, which count shared shingles exactly and return a row per text, never a
   row per pair. A large cluster is dealt into blocks, and every two blocks meet once.
4. Links join texts into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.storage import stored
from roadpulse.llm.words import column_bytes, hash_words, mix, ngram_hashes, range_hash, text_blocks

SHINGLE = 5
TREES = 24
MAX_DEPTH = 8
#: Values that follow a prefix and put the texts of one prefix in order; 16 bits each, packed in a long.
TAIL = 4
#: Texts and shingles of one block; two blocks meet in a task.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1_000_000
_COLUMNS_AT_ONCE = 4096


def prefix_depth(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix with which a pair of that similarity meets in some tree with the wanted recall."""
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text in order and their number; a shorter text is a single shingle."""
    ends = np.cumsum(counts)
    n = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n)
    start = (ends - counts)[text] + np.arange(len(text)) - (np.cumsum(n) - n)[text]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    runs = ngram_hashes(words, SHINGLE)
    out = runs[np.minimum(start, len(runs) - 1)] if len(runs) else np.zeros(len(start), dtype=np.uint64)
    out[(np.cumsum(n) - n)[short]] = range_hash(words, (ends - counts)[short], ends[short])
    return out, n


def _prints(texts: list[bytes], trees: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key of the whole word sequence, number of shingles, and prefix and tail in each tree, for each text."""
    words, counts = hash_words(texts)
    ends = np.cumsum(counts)
    shingles, n = _shingles(words, counts)
    full = np.flatnonzero(n)
    prefixes, tails = np.zeros((2, len(texts), trees), dtype=np.uint64)
    if len(full):
        factors = np.random.default_rng(4).integers(0, 1 << 31, (trees, depth + TAIL, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        low, first = shingles.astype(np.uint32), (np.cumsum(n) - n)[full]
        held = np.empty_like(low)
        for tree in range(trees):
            prefix, tail = np.full(len(full), tree, dtype=np.uint64), np.zeros(len(full), dtype=np.uint64)
            for level, (factor, shift) in enumerate(factors[tree]):
                np.multiply(low, factor, out=held)
                np.bitwise_xor(held, shift, out=held)
                least = np.minimum.reduceat(held, first).astype(np.uint64)
                if level < depth:
                    prefix = mix(prefix + least)
                else:
                    tail = tail << np.uint64(16) | mix(least) >> np.uint64(48)
            prefixes[full, tree], tails[full, tree] = prefix, tail
    return range_hash(words, ends - counts, ends), n, prefixes, tails


def _print_batch(batch: pa.RecordBatch, trees: int, depth: int) -> pa.RecordBatch:
    parts = [_prints(block, trees, depth) for _, block in text_blocks(column_bytes(batch, "text"))]
    key, n, *forest = (np.concatenate(p) for p in zip(*parts))
    prefixes, tails = (pa.ListArray.from_arrays(np.arange(0, values.size + 1, trees, dtype=np.int32), values.view(np.int64).ravel())
                       for values in forest)
    return pa.record_batch({"doc": batch.column("doc"), "tag": batch.column("tag"), "key": pa.array(key.view(np.int64), mask=n == 0),
                            "n": n.astype(np.int32), "prefixes": prefixes, "tails": tails})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each two rows in a row that share their prefix."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows:
            prefix, key = batch.column("prefix").to_numpy(), batch.column("key").to_numpy()
            met = np.flatnonzero((prefix[1:] == prefix[:-1]) & (key[1:] != key[:-1]))
            last = batch.slice(batch.num_rows - 1)
            yield pa.record_batch({"a": key[met], "b": key[met + 1]})


def _alike(a: str, b: str, trees: int) -> Column:
    """Share of the values in two texts' tails that agree, an estimate of their similarity."""
    def agreeing(x: Column, y: Column) -> Column:
        apart = x.bitwiseXOR(y)
        return sum((F.shiftrightunsigned(apart, 16 * i).bitwiseAND(F.lit(0xFFFF)) == 0).cast("int") for i in range(TAIL))
    return F.aggregate(F.zip_with(a, b, agreeing), F.lit(0), lambda total, n: total + n) / (trees * TAIL)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, by products of slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(common.sum()), _COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS_AT_ONCE]))
        has = np.zeros((len(sets), _COLUMNS_AT_ONCE if common.sum() > _COLUMNS_AT_ONCE else int(common.sum())), np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has @ has.T
    return shared


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links of the texts that meet in one task: per text, their number and the least key it hangs together with."""
    keys, block = table.column("key").to_numpy(), table.column("block").to_numpy()
    keys, one = np.unique(keys, return_index=True)
    block = block[one]
    texts = table.column("text").cast(pa.binary()).take(pa.array(one)).to_pylist()
    sets = []
    for _, part in text_blocks(texts):
        words, counts = hash_words(part)
        shingles, n = _shingles(words, counts)
        sets += [np.unique(s) for s in np.split(shingles, np.cumsum(n)[:-1])]
    size = np.array([len(s) for s in sets], dtype=np.float64)
    shared = shared_shingles(sets)
    linked = shared.astype(np.float64) * (1 + similarity) >= similarity * (size[:, None] + size) - 1e-6
    np.fill_diagonal(linked, False)
    if table.column("low")[0].as_py() != table.column("high")[0].as_py():
        linked &= block[:, None] != block  # texts of one block meet in that block's own task
    root = np.arange(len(keys))
    while True:
        least = np.minimum(root, np.where(linked, root, len(keys)).min(axis=1, initial=len(keys)))
        least = least[least]
        if (least == root).all():
            break
        root = least
    return pa.table({"key": keys, "root": keys[root], "links": linked.sum(axis=1).astype(np.int64)})


def _place() -> list[Column]:
    """``doc``, the id with null as the least, and ``tag``, a hash of the text: different texts may share an id."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("tag")]


def _classes(docs: DataFrame, similarity: float, recall: float, trees: int) -> tuple[DataFrame, DataFrame]:
    """The prints of all rows, and for each different text its first row (``doc``, ``tag``), class (``root``) and links."""
    depth = prefix_depth(similarity, recall, trees)
    texts = docs.select(*_place(), "text")

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_print_batch(b, trees, depth) for b in batches if b.num_rows)

    prints = stored(texts.mapInArrow(prints_of, "doc long, tag long, key long, n int, prefixes array<long>, tails array<long>"), "prints")
    distinct = stored(prints.where("key IS NOT NULL").groupBy("key").agg(
        F.min(F.struct("doc", "tag")).alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.first("prefixes").alias("prefixes"), F.first("tails").alias("tails"))
        .select("key", "first.*", "copies", "n", "prefixes", "tails"), "distinct-texts")

    in_tree = distinct.select("key", F.explode(F.arrays_zip("prefixes", "tails")).alias("t")) \
        .select("key", F.col("t.prefixes").alias("prefix"), F.col("t.tails").alias("tail"))
    meeting = in_tree.groupBy("prefix").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most")
    shared = in_tree.join(meeting.select("prefix", "least"), "prefix")
    side_by_side = shared.drop("least").repartitionByRange("prefix", "tail", "key").sortWithinPartitions("prefix", "tail", "key") \
        .mapInArrow(_neighbours, "a long, b long")
    # Links to one text of each prefix add few candidates, and large groups of copies hang together by short paths.
    met = side_by_side.unionByName(shared.select(F.col("key").alias("a"), F.col("least").alias("b")).where("a != b")) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    # Estimates lie within five standard deviations of the true similarity.
    least_alike = similarity - 5 * (similarity * (1 - similarity) / (trees * TAIL)) ** 0.5
    sides = [distinct.select(F.col("key").alias(side), F.col("tails").alias(f"tails_{side}")) for side in "ab"]
    candidates = met.join(sides[0], "a").join(sides[1], "b").where(_alike("tails_a", "tails_b", trees) >= least_alike)
    cluster = connected_components(candidates.select("a", "b"))
    members = cluster.unionByName(cluster.select(F.col("root").alias("node"), "root").distinct())
    members = stored(members.join(distinct.select(F.col("key").alias("node"), "doc", "tag", "n"), "node"), "clusters")

    blocks = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .select("doc", "tag", F.col("node").alias("key"), F.col("root").alias("cluster"), "block", "blocks"))
    # Texts are always shuffled, so that the cost per document is the same for small and large corpora.
    # Repeated rows collapse before the shuffle, which the join then shares.
    once = texts.groupBy("doc", "tag").agg(F.first("text").alias("text"))
    met = (once.join(dealt.hint("merge"), ["doc", "tag"])
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                   "block", "key", "text"))

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, similarity)

    links = stored(met.groupBy("cluster", "low", "high").applyInArrow(compare, "key long, root long, links long"), "compared")
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    classed = (distinct.select("key", "doc", "tag", "copies").join(roots.withColumnRenamed("node", "key"), "key", "left")
               .join(counts, "key", "left").withColumn("root", F.coalesce("root", "key")))
    return prints, classed


def link_near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, trees: int = TREES) -> DataFrame:
    """Class and links of each document by the Jaccard similarity of its five-word shingles.

    Reads ``doc_id`` (an integer) and ``text``. Returns one row per row of ``docs``: ``doc_id``; ``class_id``, the least
    ``doc_id`` that it hangs together with by links; ``n_links``, how many different texts are at least that
    similar to it; and ``n_copies``, how many rows have the same words.

    A text of fewer than five words is one shingle. A null or empty text has none and is a class of its
    own, with one copy. A null ``doc_id`` counts as the least. Repeated rows are copies. ``recall`` is the
    chance that a pair exactly at the threshold is compared; more similar pairs fare better.
    """
    prints, classed = _classes(docs, similarity, recall, trees)
    least = classed.groupBy("root").agg(F.min("doc").alias("class"))
    result = classed.join(least, "root").select("key", "class", "links", "copies")
    own = prints.select("doc", "key").join(result, "key", "left")
    return own.select(F.when(F.col("doc") != F.lit(-(1 << 63)), F.col("doc")).alias("doc_id"),
                      F.nullif(F.coalesce("class", "doc"), F.lit(-(1 << 63))).alias("class_id"),
                      F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("copies", F.lit(1)).cast("long").alias("n_copies"))


def keep_one_of_each_class(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, trees: int = TREES) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all its columns.

    It is the row with the least ``doc_id``, null first; a hash of the text decides between texts with the same id.
    Of rows with the same id and text, one stays. A text without words is a class of its own, so all such rows stay.
    """
    _, classed = _classes(docs, similarity, recall, trees)
    first = classed.groupBy("root").agg(F.min(F.struct("doc", "tag")).alias("first")).select("first.*")
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    others = F.to_json(F.struct(*[c for c in docs.columns if c != "text"]))
    rows = docs.where(worded).select(*_place(), F.struct(*docs.columns).alias("row"), others.alias("others"))
    once = rows.groupBy("doc", "tag").agg(F.min_by("row", "others").alias("row"))
    return once.join(first, ["doc", "tag"], "left_semi").select("row.*").unionByName(docs.where(~worded))
