"""Word hashing over whole texts, vectorised with numpy inside Spark tasks.

Texts are split into words by byte class and every word becomes one 64-bit hash, so
sequence operators compare numbers instead of strings. Work runs over pieces of a
quarter megabyte cut between words, which bounds memory for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Bytes that separate words written between ASCII white space.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate words made of ASCII letters, ASCII digits and every non-ASCII character.
NOT_LETTER_OR_DIGIT = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for later calls."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n > 2 * PIECE:
            return known
        _powers[int(base)] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, independent of where the range lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(values) + 1)[starts])


def _piece_hashes(piece: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``piece``, which begins and ends with a separator."""
    inside = ~separators[piece]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return starts, range_hash(_BYTE_VALUES[piece], starts, ends)


def _pieces(raw: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cut ``raw`` between words into pieces of about ``PIECE`` bytes, longer only for one longer word."""
    at = 0
    while at < len(raw):
        end = at + PIECE
        while end < len(raw):
            gaps = np.flatnonzero(separators[raw[max(at + 1, end - 4096):end]])
            if len(gaps):
                end = max(at + 1, end - 4096) + int(gaps[-1])
                break
            end += 4096
        end = min(end, len(raw) - 1)
        yield at, raw[at:end + 1]
        at = end if end < len(raw) - 1 else len(raw)


def hash_words(texts: Sequence[bytes], separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and the number of words of each text."""
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    starts, hashes = [], []
    for at, piece in _pieces(raw, separators):
        s, h = _piece_hashes(piece, separators)
        starts.append(s + at)
        hashes.append(h)
    bounds = np.searchsorted(np.concatenate(starts), text_starts)
    return np.concatenate(hashes), np.diff(bounds)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; shorter input gives none."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(words) - n + 1)
    return range_hash(words, starts, starts + n)


def in_one_text(counts: np.ndarray, n: int) -> np.ndarray:
    """For each run of ``n`` words over concatenated texts, whether it lies in a single text."""
    total = int(counts.sum())
    inside = np.ones(max(total - n + 1, 0), dtype=bool)
    for back in range(1, n):
        at = np.cumsum(counts)[:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def text_blocks(texts: Sequence[bytes | None], size: int = 4 * PIECE) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive blocks of about ``size`` bytes of UTF-8 texts (null as empty), with each block's offset."""
    first, block, held = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if block and held + len(text) > size:
            yield first, block
            first, block, held = i, [], 0
        block.append(text)
        held += len(text)
    if block:
        yield first, block


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column of an Arrow batch as UTF-8 bytes, without decoding it."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` a few at a time, so that a task holds results for few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
