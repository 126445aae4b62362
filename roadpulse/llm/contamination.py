"""Benchmark texts in a training corpus, found with a distributed positional inverted index.

The corpus is indexed in shards of documents. A shard lists, for each word of the benchmark, the
places where it stands; places count through the whole shard, so one number is document and
position. A phrase of the benchmark is looked up from its rarest word in the shard: the
places of that word, less its offset in the phrase, are possible starts. Each next rarer word keeps
the starts at which its own list has the right place, until every word agrees.

The benchmark goes to the executors in blocks of bounded size, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored
from roadpulse.llm.words import NOT_LETTER_OR_DIGIT, column_bytes, hash_words, slices, text_blocks

PHRASE = 13
#: A proximity match has this many of a phrase's rarest words (all, if it has fewer) within this many words of the rarest.
RARE = 6
REACH = 26
#: Bytes of benchmark text sent to the executors at once.
BLOCK_BYTES = 2_000_000
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

RESULT = "n_words long, spans array<struct<start:int,end:int>>, items array<string>, near_items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return hash_words([t.translate(_LOWER) for t in texts], NOT_LETTER_OR_DIGIT)


class Phrases:
    """The phrases of some benchmark items, each word given by its number in the sorted list ``words``."""

    def __init__(self, items: list[tuple[str | None, bytes]]) -> None:
        self.names = [name for name, _ in items]
        hashes, counts = _words([text for _, text in items])
        self.words, number, used = np.unique(hashes, return_inverse=True, return_counts=True)
        rows, owners, rare = [], [], []
        for item, (end, n) in enumerate(zip(np.cumsum(counts), counts)):
            own = number[end - n:end]
            if 0 < n < PHRASE:
                own = np.r_[own, np.full(PHRASE - n, -1)]
            if n:
                rows.append(np.lib.stride_tricks.sliding_window_view(own, PHRASE))
                owners.append(np.full(len(rows[-1]), item))
                seldom = {tuple(sorted(set(row) - {-1}, key=lambda w: (used[w], w))[:RARE]) for row in rows[-1].tolist()}
                rare += [[item, *s, *[-1] * (RARE - len(s))] for s in sorted(seldom)]
        self.phrases = np.concatenate(rows) if rows else np.zeros((0, PHRASE), dtype=np.int64)
        self.owner = np.concatenate(owners) if owners else np.zeros(0, dtype=np.int64)
        self.sizes = (self.phrases >= 0).sum(axis=1)
        self.rare = np.array(rare, dtype=np.int64).reshape(-1, RARE + 1)


class Shard:
    """Where the listed words stand in some documents: for each word an ascending list of places."""

    def __init__(self, texts: list[bytes], listed: np.ndarray) -> None:
        words, self.counts = _words(texts)
        before = np.cumsum(self.counts) - self.counts
        # A gap keeps matches from running from one document into the next.
        self.starts = before + (REACH + 1) * np.arange(1, len(texts) + 1)
        self.width = int(self.starts[-1] + self.counts[-1]) + REACH + PHRASE + 1
        number = np.minimum(np.searchsorted(listed, words), len(listed) - 1)
        place = np.arange(len(words)) + np.repeat(self.starts - before, self.counts)
        known = listed[number] == words
        #: Word and place in one number: the lists one after the other, and an end that no search passes.
        self.postings = np.r_[np.sort(number[known] * self.width + place[known]), np.iinfo(np.int64).max]
        self.first = np.searchsorted(self.postings, np.arange(len(listed) + 1) * self.width)

    def has(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word's list has a place from ``low`` to ``high``."""
        at = np.searchsorted(self.postings, word * self.width + low)
        return self.postings[at] - word * self.width <= high

    def places(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each word, and for each the position in ``word`` that it belongs to."""
        n = self.first[word + 1] - self.first[word]
        which = np.repeat(np.arange(len(word)), n)
        at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + self.first[word][which]
        return self.postings[at] - word[which] * self.width, which

    def exact(self, p: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of each phrase that occurs, from its rarest word on."""
        often = np.r_[np.diff(self.first), np.iinfo(np.int64).max][p.phrases]
        alive = np.flatnonzero(often.min(axis=1) > 0)
        order = np.argsort(often[alive], axis=1, kind="stable")
        place, which = self.places(p.phrases[alive, order[:, 0]])
        start = place - order[which, 0]
        for k in range(1, PHRASE):
            offset = order[which, k]
            word = p.phrases[alive[which], offset]
            ok = (word < 0) | self.has(np.maximum(word, 0), start + offset, start + offset)
            start, which = start[ok], which[ok]
        return start, alive[which]

    def near(self, p: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Place and item of each group of rare words that stand close together."""
        place, which = self.places(p.rare[:, 1])
        for k in range(2, RARE + 1):
            word = p.rare[which, k]
            ok = (word < 0) | self.has(np.maximum(word, 0), place - REACH, place + REACH)
            place, which = place[ok], which[ok]
        return place, p.rare[which, 0]

    def doc_of(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, place, side="right") - 1


def _search(texts: list[bytes], p: Phrases) -> tuple[np.ndarray, list[dict[str, set]]]:
    """Word counts, and for each text the spans, items and nearly matching items found in it."""
    shard = Shard(texts, p.words)
    found: list[dict[str, set]] = [{"spans": set(), "items": set(), "near_items": set()} for _ in texts]
    start, phrase = shard.exact(p)
    doc = shard.doc_of(start)
    for d, s, n, item in zip(doc.tolist(), (start - shard.starts[doc]).tolist(), p.sizes[phrase].tolist(),
                             p.owner[phrase].tolist()):
        found[d]["spans"].add((s, s + n))
        found[d]["items"].add(p.names[item])
    place, item = shard.near(p)
    for d, i in zip(shard.doc_of(place).tolist(), item.tolist()):
        found[d]["near_items"].add(p.names[i])
    return shard.counts, found


def _merged(spans: set[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items in blocks of bounded size; there is one at least."""
    block: list[tuple[str | None, bytes]] = []
    held = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        text = (row.text or "").encode("utf-8")
        if block and held + len(text) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((row.item_id, text))
        held += len(text)
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to each document where it repeats phrases of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII letters in lower case. A phrase is
    13 consecutive words of an item, or all words of a shorter item. Adds ``n_words``; ``spans``, the words
    inside phrases (end exclusive, merged); ``items`` with an exact phrase; and ``near_items``, further items of
    which a phrase's rarest words stand close together. Items are sorted as strings, and equal ids count once.

    Each row is judged alone, so repeated rows get equal results and an empty table stays empty. A null text has
    no words. Phrases of an item without an id are marked in ``spans`` but not listed. Input columns named
    like an added one are replaced; all others are kept. A benchmark over ``BLOCK_BYTES`` takes one pass
    over the documents for each block, with the result stored between.
    """
    added = [c.split()[0] for c in ("n_words", "spans", "items", "near_items")]
    rest = docs.drop(*added)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    result = None
    for block in _blocks(benchmark):
        result = rest if result is None else stored(result, "benchmark-matches")
        result = _search_block(result, block, f"{fields}, {RESULT}")
    return result


def _search_block(docs: DataFrame, block: list[tuple[str | None, bytes]], schema: str) -> DataFrame:
    items = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(items.value)
        for batch in slices(batches):
            counts: list[int] = []
            found: list[dict[str, set]] = []
            for _, texts in text_blocks(column_bytes(batch, "text")):
                if len(phrases.words):
                    n, more = _search(texts, phrases)
                else:
                    n, more = _words(texts)[1], [{"spans": set(), "items": set(), "near_items": set()} for _ in texts]
                counts += n.tolist()
                found += more
            columns = {c: batch.column(c) for c in batch.schema.names}
            if "spans" in columns:  # what earlier blocks of the benchmark have found
                for own, spans, names, near in zip(found, *(columns[c].to_pylist() for c in ("spans", "items", "near_items"))):
                    own["spans"] |= {(s["start"], s["end"]) for s in spans}
                    own["items"] |= set(names)
                    own["near_items"] |= set(near)
            yield pa.record_batch(columns | {
                "n_words": pa.array(counts, pa.int64()),
                "spans": pa.array([_merged(f["spans"]) for f in found], _SPANS),
                "items": pa.array([sorted(f["items"] - {None}) for f in found], pa.list_(pa.string())),
                "near_items": pa.array([sorted(f["near_items"] - f["items"] - {None}) for f in found],
                                       pa.list_(pa.string()))})

    return docs.mapInArrow(run, schema)


def is_contaminated(per_cent: int = 5) -> Column:
    """Whether at least ``per_cent`` of a document's words stand in benchmark phrases."""
    hit = words_hit()
    return (hit > 0) & (100 * hit >= per_cent * F.col("n_words"))


def words_hit() -> Column:
    """Number of a document's words inside benchmark phrases."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
