"""Secrets in running text: fixed patterns, and strings that a tokenizer finds hard to write.

A vocabulary learnt from ordinary text spends few characters per token on random strings. Long
unbroken strings below a ratio of characters to tokens are reported unless they are known
identifiers: digests, UUIDs and plain numbers.
"""

from __future__ import annotations

import base64
import os
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.spans import Span, add_spans

KINDS = ("assign", "access", "hex", "random")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SLICE = 512

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"[0-9a-f]{24,}+")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}+")
_DIGEST = re.compile(r"(?i)[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}")
_IDENTIFIER = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_=/+-]*")


def load_vocabulary(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token ranks from a ``.tiktoken`` file: one base64 token and its rank a line."""
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


def looks_random(encoding: tiktoken.Encoding, text: str, ratio: float) -> bool:
    """Whether ``text`` needs many tokens for its length; it mixes letters and digits or is letters alone.

    Long words can come near the ratio, so letters alone must stay below nine tenths of it.
    """
    if text.isalpha():
        ratio *= 0.9
    elif not (re.search("[0-9]", text) and re.search("[A-Za-z]", text)):
        return False
    if _DIGEST.fullmatch(text) or _IDENTIFIER.fullmatch(text):
        return False
    tokens = sum(len(encoding.encode_ordinary(text[i:i + _SLICE])) for i in range(0, len(text), _SLICE))
    return len(text) < ratio * tokens


def find_secrets(text: str, encoding: tiktoken.Encoding, ratio: float = 2.0) -> list[Span]:
    """Every secret in ``text``; the score of a random string is 1, of the others 0.9."""
    found = [("assign", *m.span(), 0.9, True) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [("access", *m.span(), 0.9, True) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span(), 0.9, True) for m in _HEX.finditer(text)]
    plain = sorted((s[1], s[2]) for s in found)
    at = reach = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(plain) and plain[at][0] < m.end():
            reach, at = max(reach, plain[at][1]), at + 1
        if reach <= m.start() and looks_random(encoding, m.group(), ratio):
            found.append(("random", *m.span(), 1.0, False))
    return found


def add_secrets(docs: DataFrame, vocabulary: str | None = None, ratio: float = 2.0) -> DataFrame:
    """Add ``spans``: the secrets of each row's ``text``.

    ``vocabulary`` is the path of a ``.tiktoken`` rank file, by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names. It is sent to the executors once.
    Strings with fewer than ``ratio`` characters per token count as random.

    Each row is judged alone, so repeated rows get equal results and an empty table stays empty. A null
    or empty text has no spans. An input column called ``spans`` is replaced; all others are kept.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(load_vocabulary(docs.sparkSession, path))
    ready: list[tiktoken.Encoding] = []

    def find(text: str) -> list[Span]:
        if not ready:
            ready.append(tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={}))
        return find_secrets(text, ready[0], ratio)

    return add_spans(docs, find, KINDS)
