"""What conversations have in common from their first turn on, as a tree of shared beginnings.

1. Conversations become sequences of turn hashes. Equal sequences collapse to one, with their number.
2. Sorted sequences are dealt to shards. A shard writes its tree as balanced parentheses: a node opens
   before its subtree and closes behind it. A tree of minima over the running excess of open over closed
   ones finds each closing bracket, which delimits the subtree. Differences of running sums between the
   two brackets count its conversations, leaves and savings.
3. Only the first and the last sequence of a shard can have nodes in common with other shards. Their
   sums, two paths for each shard, are merged in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored
from roadpulse.llm.words import range_hash

SHARD_TURNS = 500_000
_CHUNK_IDS = 50_000

_SUMS = ("convs", "children", "leaves", "saved")
_SPINE = ("struct<ids:array<long>,chars:array<long>,first:array<long>,"
          + ",".join(f"{s}:array<long>" for s in _SUMS) + ",ends:array<binary>>")
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
          "ends binary")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its turns in order: a hash of role and text, and the text's length in ``chars``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text counts as empty and a null turn comes first.
    Equal turn numbers follow by role and text, of which the first 32 characters and a hash count. Repeated
    rows are turns of their own. Rows without a ``conv_id`` belong to no conversation. A conversation's hashes,
    16 bytes a turn, must fit in a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("start"),
                    F.xxhash64(role, text).alias("id"), F.length(text).cast("long").alias("chars"))
    return (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("t"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
            .select("conv_id", F.transform("t", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars"))).alias("turns")))


# --- digests of member lists


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive ids of one sequence as text, a row for at most ``_CHUNK_IDS`` of them."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1 if len(a) else np.zeros(0, np.int64)
        cuts = np.union1d(cuts, np.arange(0, len(a), _CHUNK_IDS)).astype(np.int64)
        text = [",".join(map(str, part.tolist())).encode() for part in np.split(ids, cuts[1:])] if len(a) else []
        yield pa.record_batch({"a": a[cuts], "b": b[cuts], "first": ids[cuts], "text": pa.array(text, pa.binary()),
                               "n": np.diff([*cuts, len(a)]).astype(np.int64)})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the chunks of each sequence, read in order and never held together."""
    key, first, n, sha = None, 0, 0, None
    for batch in batches:
        out: list[tuple] = []
        for a, b, least, text, more in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "first", "text", "n"))):
            if (a, b) != key:
                if key:
                    out.append((*key, first, n, sha.digest()))
                key, first, n, sha = (a, b), least, 0, hashlib.sha256()
            else:
                sha.update(b",")
            sha.update(text)
            n += more
        yield _members_batch(out)
    if key:
        yield _members_batch([(*key, first, n, sha.digest())])


def _members_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["a", "b", "first", "n", "ends"])


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each different ``turns`` with its least ``conv_id``, number of conversations and digest of their ids."""
    key = [F.xxhash64("turns").alias("a"), F.xxhash64(F.lit("b"), "turns").alias("b")]
    keyed = stored(sequences.select(*key, "conv_id", "turns"), "conversation-turns")
    chunks = (keyed.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id")
              .sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(_chunks, "a long, b long, first long, text binary, n long"))
    members = (chunks.repartition("a", "b").sortWithinPartitions("a", "b", "first")
               .mapInArrow(_digests, "a long, b long, first long, n long, ends binary"))
    return keyed.groupBy("a", "b").agg(F.first("turns").alias("turns")).join(members, ["a", "b"]).drop("a", "b")


# --- one shard's tree


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each bracket that opens at ``opens`` closes: the next place of lower excess, found in a tree of minima."""
    size = 1 << int(len(excess)).bit_length()
    minima = [np.concatenate([excess, np.full(size - len(excess), -1, excess.dtype)])]
    while len(minima[-1]) > 1:
        minima.append(minima[-1].reshape(-1, 2).min(axis=1))
    below = excess[opens] - 1
    at, level = opens + 1, np.full(len(opens), len(minima) - 1)
    active = np.arange(len(opens))
    for up, row in enumerate(minima[:-1]):
        place = at[active]
        found = (place & 1 == 1) & (row[place] <= below[active])
        level[active[found]] = up
        active, place = active[~found], place[~found]
        at[active] = (place + 1) >> 1
        if not len(active):
            break
    for down in range(int(level.max(initial=0)), 0, -1):
        inside = np.flatnonzero(level >= down)
        left = 2 * at[inside]
        at[inside] = left + (minima[down - 1][left] > below[inside])
    return at


class Trie:
    """The tree of sorted different sequences; nodes are numbered as they open, from the root at 0.

    ``counts`` are the lengths of the sequences, whose items lie end to end in the arrays ``items``.
    """

    def __init__(self, counts: np.ndarray, *items: np.ndarray) -> None:
        self.starts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(owner)) - self.starts[owner]
        before = np.maximum(owner - 1, 0)
        other = np.minimum(self.starts[before] + place, max(len(owner) - 1, 0))
        same = (owner > 0) & (place < counts[before])
        for item in items:
            same &= item == item[other]
        differ = np.cumsum(~same)
        base = np.concatenate([[0], differ])[self.starts[owner]]
        new = differ > base
        opened = np.bincount(owner[new], minlength=len(counts))
        closed = np.concatenate([[0], counts[:-1] - (counts - opened)[1:]])
        steps = np.stack([closed, opened], axis=1).ravel()
        bits = np.concatenate([[1], np.repeat(np.tile([0, 1], len(counts)), steps), np.zeros(counts[-1] + 1, np.int64)])
        excess = np.cumsum(2 * bits - 1)
        opens = np.flatnonzero(bits)
        closes = find_close(excess, opens)
        #: For each node, its item (of the first sequence that has it; -1 at the root), depth and the end of its subtree.
        self.item = np.concatenate([[-1], np.flatnonzero(new)])
        self.depth = excess[opens] - 1
        self.until = np.arange(len(opens)) + (closes - opens + 1) // 2
        #: The node at which each sequence ends.
        self.end = np.cumsum(opened)
        pairs = np.concatenate([[0], np.cumsum(bits[:-1] & (1 - bits[1:]))])
        self.leaves = pairs[closes] - pairs[opens]
        self._by_depth = np.sort(self.depth * len(opens) + np.arange(len(opens)))
        self.parent = self._last_at(self.depth - 1, np.arange(len(opens)))

    def _last_at(self, depth: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The last node of that depth up to ``node``; -1 above the root."""
        n = len(self.item)
        found = np.searchsorted(self._by_depth, depth * n + node, "right") - 1
        return np.where(depth < 0, -1, self._by_depth[np.maximum(found, 0)] % n)

    def path(self, sequence: int) -> np.ndarray:
        """The nodes from the root to the end of a sequence."""
        end = self.end[sequence]
        depth = np.arange(self.depth[end] + 1)
        return self._last_at(depth, np.full(len(depth), end))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum of the nodes' ``values`` over each subtree."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.until] - sums[:-1]

    def children(self, counted: np.ndarray | None = None) -> np.ndarray:
        """Number of each node's children, or of those that are ``counted``."""
        parents = self.parent[1:] if counted is None else self.parent[1:][counted[1:]]
        return np.bincount(parents, minlength=len(self.item))

    def least(self, values: np.ndarray) -> np.ndarray:
        """The least of the sequences' ``values`` over each subtree."""
        low, high = np.searchsorted(self.end, np.arange(len(self.item))), np.searchsorted(self.end, self.until)
        padded = np.append(values, np.iinfo(np.int64).max)
        return np.minimum.reduceat(padded, np.stack([low, high], axis=1).ravel())[::2]


def _shard(table: pa.Table) -> pa.RecordBatch:
    """Nodes of one shard, complete but for those on its first and last sequence, which come as two sums along these."""
    turns = table.column("turns").combine_chunks()
    counts = np.asarray(turns.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    flat = turns.flatten()
    ids, chars = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    first, copies = table.column("first").to_numpy(), table.column("n").to_numpy()
    trie = Trie(counts, ids, chars)
    nodes = len(trie.item)
    ends = np.zeros(nodes, np.int64)
    ends[trie.end] = copies
    own = np.where(trie.item >= 0, np.append(chars, 0)[trie.item], 0)
    convs, least = trie.below(ends), trie.least(first)
    digest = np.full(nodes, None, dtype=object)
    digest[trie.end] = table.column("ends").to_pylist()

    paths = [trie.path(0), trie.path(len(counts) - 1)]
    spine = np.zeros(nodes, bool)
    spine[np.concatenate(paths)] = True
    saved = np.where(spine, 0, (convs - 1) * own)
    sums = {"convs": ends.copy(), "children": trie.children(~spine)} | {s: np.zeros(nodes, np.int64) for s in ("leaves", "saved")}
    # What hangs on the two sequences: whole subtrees, each counted at the node that holds it.
    top = np.flatnonzero(~spine & spine[trie.parent])
    for name, values in (("convs", convs), ("leaves", trie.leaves), ("saved", trie.below(saved))):
        np.add.at(sums[name], trie.parent[top], values[top])

    spines, keys = [], np.zeros(nodes, np.int64)
    for path in paths if len(counts) > 1 else paths[:1]:
        items = trie.item[path[1:]]
        steps = np.arange(len(path))
        keys[path] = range_hash(ids[items].view(np.uint64), np.zeros_like(steps), steps).view(np.int64)
        spines.append({"ids": ids[items], "chars": chars[items], "first": least[path],
                       **{s: sums[s][path] for s in _SUMS}, "ends": digest[path]})
        for values in sums.values():
            values[path] = 0  # the beginning that both sequences share counts once
        digest[path] = None
    rest = np.flatnonzero(~spine)
    parent = trie.parent[rest]
    all_rows = {"conv_id": least[rest], "depth": trie.depth[rest], "parent_conv_id": least[parent], "n_convs": convs[rest],
                "n_children": trie.children()[rest], "n_leaves": trie.leaves[rest], "saved": trie.below(saved)[rest]}
    empty = pa.nulls(len(spines), pa.int64())
    columns = {name: pa.concat_arrays([pa.array(values, pa.int64()), empty]) for name, values in all_rows.items()}
    columns["ends"] = pa.array([*digest[rest], *[None] * len(spines)], pa.binary())
    columns["parent_key"] = pa.concat_arrays([pa.array(keys[parent], pa.int64(), mask=~spine[parent]), empty])
    columns["spine"] = pa.array([*[None] * len(rest), *spines], _spine_type())
    return pa.record_batch(columns)


def _spine_type() -> pa.DataType:
    numbers = pa.list_(pa.int64())
    return pa.struct([*[(name, numbers) for name in ("ids", "chars", "first", *_SUMS)], ("ends", pa.list_(pa.binary()))])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the first and last sequences of all shards, which come sorted."""
    rows = [r for batch in batches for r in batch.column("spine").to_pylist()]
    if not rows:
        return
    counts = np.array([len(r["ids"]) for r in rows])
    ids, chars = (np.array([v for r in rows for v in r[c]], dtype=np.int64) for c in ("ids", "chars"))
    trie = Trie(counts, ids, chars)
    nodes = len(trie.item)
    sums = {s: np.zeros(nodes, np.int64) for s in _SUMS}
    least, digest = np.full(nodes, np.iinfo(np.int64).max), np.full(nodes, None, dtype=object)
    keys = np.zeros(nodes, np.int64)
    for i, row in enumerate(rows):
        path = trie.path(i)
        for s in _SUMS:
            sums[s][path] += row[s]
        least[path] = np.minimum(least[path], row["first"])
        steps = np.arange(len(path))
        keys[path] = range_hash(np.array(row["ids"], np.int64).view(np.uint64), np.zeros_like(steps), steps).view(np.int64)
        for node, ends in zip(path, row["ends"]):
            digest[node] = ends or digest[node]
    convs, children = trie.below(sums["convs"]), trie.children() + sums["children"]
    own = np.where(trie.item >= 0, np.append(chars, 0)[trie.item], 0)
    yield pa.record_batch({
        "conv_id": least, "depth": trie.depth, "parent_conv_id": pa.array(least[trie.parent], mask=trie.parent < 0),
        "n_convs": convs, "n_children": children, "n_leaves": trie.below(sums["leaves"] + (children == 0)),
        "saved": trie.below(sums["saved"] + (convs - 1) * own), "ends": pa.array(digest, pa.binary()), "key": keys})


def shared_beginnings(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each different beginning of the ``turns`` of ``sequences`` (see :func:`turn_sequences`).

    ``conv_id`` is the least of the conversations that begin so, and ``depth`` the number of turns: 0 for the root, which all
    conversations share, also those without turns. ``parent_conv_id`` belongs to the beginning without the last turn.
    ``n_convs`` counts conversations, ``n_children`` the next longer beginnings and ``n_leaves`` the complete sequences
    below that no other continues. ``saved`` is the number of characters that need not be stored or computed
    again if each shared turn is kept once, over the whole subtree. ``ends`` is the SHA-256 digest of the ids of the
    conversations that end here, ascending and joined by commas; null if none does.

    Every ``conv_id`` has one row. An empty table has no beginnings.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                held.append(part)
                turns += len(part.column("turns").flatten())
                if turns >= shard_turns:
                    yield _shard(pa.Table.from_batches(held))
                    held, turns = [], 0
        if any(b.num_rows for b in held):
            yield _shard(pa.Table.from_batches(held))

    ordered = _distinct_sequences(sequences).repartitionByRange("turns").sortWithinPartitions("turns")
    found = stored(ordered.mapInArrow(shards, f"{_NODES}, parent_key long, spine {_SPINE}"), "conversation-shards")
    spine = stored(found.where("spine IS NOT NULL").select("spine").repartition(1)
                   .sortWithinPartitions(F.arrays_zip("spine.ids", "spine.chars"))
                   .mapInArrow(_merge, _NODES + ", key long"), "conversation-spine")
    names = [c.split()[0] for c in _NODES.split(", ")]
    inside = found.where("spine IS NULL AND parent_key IS NULL").select(names)
    # The parent lies on a path that shards share, so its least conversation may be in another shard.
    hanging = (found.where("parent_key IS NOT NULL").drop("parent_conv_id")
               .join(spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    return inside.unionByName(hanging.select(names)).unionByName(spine.select(names))
