"""Shared beginnings of made-up conversations against a plain search."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.conversation_trie import find_close, shared_beginnings, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations):
    nodes, below, done = {}, {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in nodes:
        if node:
            below.setdefault(node[:-1], []).append(node)
    for node in sorted(nodes, key=len, reverse=True):
        children = below.get(node, [])
        ends = sorted(c for c in nodes[node] if len(conversations[c]) == len(node))
        saved = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        done[node] = (min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(children),
                      sum(done[c][5] for c in children) or 1, saved + sum(done[c][6] for c in children),
                      hashlib.sha256(",".join(map(str, ends)).encode()).digest() if ends else None)
    return sorted(done.values(), key=str)


def as_rows(found):
    return sorted([tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in found.collect()], key=str)


def test_closing_brackets():
    pick = random.Random(5)
    for size in (1, 2, 7, 300):
        bits, depth = [1], 1
        while len(bits) < size or depth:
            bits.append(int(depth == 0 or len(bits) < size and pick.random() < 0.5))
            depth += 2 * bits[-1] - 1
        stack, want = [], {}
        for i, bit in enumerate(bits):
            if bit:
                stack.append(i)
            else:
                want[stack.pop()] = i
        opens = np.flatnonzero(bits)
        assert find_close(np.cumsum(2 * np.array(bits) - 1), opens).tolist() == [want[i] for i in opens]


@pytest.mark.parametrize("shard_turns", [1, 12, 10**6])
def test_shared_beginnings_equal_a_plain_search(spark, shard_turns):
    pick = random.Random(shard_turns)
    conversations = {c: [(pick.choice("ua"), pick.choice(["", "é", "hello", "yes"])) for _ in range(pick.choice([1, 2, 3, 7]))]
                     for c in range(60)}
    conversations |= {c: [("u", "hello"), ("a", "hi")] for c in range(100, 200)}  # a common conversation
    conversations[300] = [("u", "x" * 50_000)] + [("a", "y")] * 300
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    pick.shuffle(rows)
    found = shared_beginnings(turn_sequences(spark.createDataFrame(rows, SCHEMA)), shard_turns)
    assert as_rows(found) == plain_tree(conversations)


def test_order_of_turns_with_nulls_and_repeats(spark):
    rows = [(7, 2, "b", "z"), (7, None, None, None), (7, 2, "a", "z"), (7, 1, "c", "q"), (7, 1, "c", "q"), (None, 1, "x", "lost")]
    plain = {7: [("", ""), ("c", "q"), ("c", "q"), ("a", "z"), ("b", "z")]}
    assert as_rows(shared_beginnings(turn_sequences(spark.createDataFrame(rows, SCHEMA)))) == plain_tree(plain)


def test_conversations_without_turns_and_empty_tables(spark):
    sequences = turn_sequences(spark.createDataFrame([(1, 1, "a", "b")], SCHEMA))
    silent = sequences.select(F.lit(0).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    assert as_rows(shared_beginnings(sequences.unionByName(silent))) == plain_tree({0: [], 1: [("a", "b")]})
    assert shared_beginnings(turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0
