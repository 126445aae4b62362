"""Passages that repeat earlier text, found by seeding on shared anchors and extending them.

1. *Seed.* Every window of ``length`` words picks as its anchor the run of ``SEED`` words
   with the least hash (winnowing), so equal windows pick equal anchors. Neighbouring
   windows with one anchor form a segment: about one row for six words.
2. *Join.* Segments meet by anchor. A segment whose whole stretch of text occurs earlier
   is a repeat as it stands; text copied in full ends here.
3. *Extend.* Where one anchor stands in different surroundings, the match may reach only part
   of the way to the left or right. The first segment of each surrounding is opened into its
   windows, and those that occur earlier are repeats.
4. Overlapping repeats of a document merge into maximal passages.

A group of copies is never paired up: each row is compared with the first of its kind, and
copies within one batch are settled before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored
from roadpulse.llm.words import column_bytes, hash_words, in_one_text, mix, ngram_hashes, range_hash, text_blocks

SEED = 8
_LOW = np.int64(0xFFFFFFFF)


def _anchors(words: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes, and for each window of ``length`` words the position of its least one (the leftmost on ties)."""
    seeds = ngram_hashes(words, seed)
    least, where, span, wanted = seeds, np.arange(len(seeds)), 1, length - seed + 1
    while span < wanted:
        step = min(span, wanted - span)
        later = least[step:] < least[:-step]
        where = np.where(later, where[step:], where[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    return seeds, where


def _block_segments(texts: list[bytes], length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, seed hash and stretch hash of each segment."""
    words, counts = hash_words(texts)
    windows = np.flatnonzero(in_one_text(counts, length))
    if not len(windows):
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    seeds, where = _anchors(words, length, seed)
    anchor = where[windows]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)]
    first = np.flatnonzero(new)
    n = np.diff(np.r_[first, len(windows)])
    start, anchor = windows[first], anchor[first]
    stretch = range_hash(words, start, start + n + length - 1)
    stretch = mix(stretch + (anchor - start).astype(np.uint64))
    offsets = np.r_[0, np.cumsum(counts)]
    text = np.searchsorted(offsets, start, side="right") - 1
    return text, start - offsets[text], n, seeds[anchor], stretch


def _segment_batch(batch: pa.RecordBatch, length: int, seed: int) -> pa.RecordBatch:
    parts = []
    for first, block in text_blocks(column_bytes(batch, "text")):
        text, *rest = _block_segments(block, length, seed)
        parts.append((text + first, *rest))
    text, start, n, seeds, stretch = (np.concatenate(p) for p in zip(*parts))
    doc = batch.column("doc").to_numpy()[text]
    at = (batch.column("tag").to_numpy()[text] << 32) | start
    order = np.lexsort((at, doc, stretch, seeds))
    doc, at, n, seeds, stretch = doc[order], at[order], n[order], seeds[order], stretch[order]
    new = np.r_[True, (seeds[1:] != seeds[:-1]) | (stretch[1:] != stretch[:-1])][:len(seeds)]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = (doc != doc[head]) | (at != at[head])
    # Neighbouring repeats of one text become one row that only has to reach its document.
    order = np.flatnonzero(again)[np.lexsort((at[again], doc[again]))]
    d, a, m = doc[order], at[order], n[order]
    cut = np.flatnonzero(np.r_[True, (d[1:] != d[:-1]) | (a[1:] != a[:-1] + m[:-1])][:len(d)])
    total = np.add.reduceat(m, cut) if len(cut) else m
    own = np.r_[seeds[~again], mix(d[cut].view(np.uint64) + a[cut].view(np.uint64))]
    settled = np.r_[np.zeros(int((~again).sum()), dtype=bool), np.ones(len(cut), dtype=bool)]
    spans = np.r_[stretch[~again], np.zeros(len(cut), dtype=np.uint64)]
    return pa.record_batch({
        "seed": own.view(np.int64), "stretch": pa.array(spans.view(np.int64), mask=settled),
        "doc": np.r_[doc[~again], d[cut]], "at": np.r_[at[~again], a[cut]],
        "n": np.r_[n[~again], total].astype(np.int32)})


def _windows_of_open_segments(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Hashes and places of the windows in the opened segments of each document."""
    doc, tag = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
    marks = batch.column("marks").to_pylist()
    out = []
    for first, block in text_blocks(column_bytes(batch, "text")):
        words, counts = hash_words(block)
        offsets = np.r_[0, np.cumsum(counts)]
        wanted = [(i, m["start"], m["n"]) for i in range(len(block)) for m in marks[first + i] if m["open"]]
        if wanted:
            text, start, n = np.array(wanted, dtype=np.int64).T
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text, start = np.repeat(text, n), np.repeat(start, n) + step
            at = offsets[text] + start
            out.append((range_hash(words, at, at + length), range_hash(words, at, at + length // 2),
                        doc[first + text], (tag[first + text] << 32) | start))
    if not out:
        out = [(np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2]
    window, half, doc, at = (np.concatenate(p) for p in zip(*out))
    return pa.record_batch({"window": window.view(np.int64), "half": half.view(np.int64), "doc": doc, "at": at})


def _cut(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge each document's repeats into passages and take them out of its words."""
    counts, passages, kept = [], [], []
    rows = zip(column_bytes(batch, "text"), batch.column("marks").to_pylist(), batch.column("starts").to_pylist())
    for text, marks, starts in rows:
        words = (text or b"").split()
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for start, n in [(m["start"], m["n"]) for m in marks or [] if not m["open"]] + [(s, 1) for s in starts or []]:
            change[start] += 1
            change[start + n + length - 1] -= 1
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change)[:-1] > 0, 0])).tolist()
        found = list(zip(edges[::2], edges[1::2]))
        for start, end in reversed(found):
            del words[start:end]
        counts.append(len(change) - 1)
        passages.append([{"start": s, "end": e} for s, e in found])
        kept.append(b" ".join(words))
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                            "passages": pa.array(passages, kinds), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def cut_repeated_passages(docs: DataFrame, length: int = 20, seed: int = SEED) -> DataFrame:
    """Take out of each document the passages of ``length`` or more words that occur earlier.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored. Words are what stands
    between ASCII white space. Earlier means a smaller ``doc_id``, or an earlier start in the
    same document. Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``passages``
    (word positions, end exclusive) and ``kept``, the other words joined by one space.

    A null text counts as empty. A null ``doc_id`` comes before all others. Rows with the same
    ``doc_id`` and text are one document and get the same result; different texts under one
    ``doc_id`` are compared in the order of a hash of their text.
    """
    if not 1 <= seed <= length:
        raise ValueError("seed must lie between 1 and length")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                        F.pmod(F.xxhash64("text"), F.lit(1 << 31)).alias("tag"), "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_segment_batch(b, length, seed) for b in batches if b.num_rows)

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_windows_of_open_segments(b, length) for b in batches if b.num_rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_cut(b, length) for b in batches if b.num_rows)

    found = texts.mapInArrow(segments, "seed long, stretch long, doc long, at long, n int")
    by_seed = Window.partitionBy("seed").orderBy("stretch", "doc", "at").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    alike = Window.partitionBy("seed", "stretch").orderBy("doc", "at")
    judged = (found
              .withColumn("mixed", F.first("stretch").over(by_seed) != F.last("stretch").over(by_seed))
              .withColumn("repeat", F.col("stretch").isNull() | (F.rank().over(alike) > 1))
              .where(F.col("repeat") | F.col("mixed")))
    place = [F.shiftright("at", 32).alias("tag"), F.col("at").bitwiseAND(F.lit(int(_LOW))).cast("int").alias("start")]
    marks = stored(judged.select("doc", *place, "n", (~F.col("repeat")).alias("open"))
                   .groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "n", "open")).alias("marks")),
                   "repeat-marks")

    same_window = Window.partitionBy("window", "half").orderBy("doc", "at")
    partly = (texts.join(marks, ["doc", "tag"])
              .mapInArrow(open_windows, "window long, half long, doc long, at long")
              .withColumn("place", F.rank().over(same_window)).where("place > 1")
              .select("doc", *place).groupBy("doc", "tag").agg(F.collect_set("start").alias("starts")))
    return (texts.join(marks, ["doc", "tag"], "left").join(partly, ["doc", "tag"], "left")
            .select("doc_id", "text", "marks", "starts")
            .mapInArrow(cut, "doc_id long, n_words long, passages array<struct<start:long,end:long>>, kept string"))
