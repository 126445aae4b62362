"""Line-first cleaning: drop lines that are not prose, then reject texts that lose too much.

A line fails when it reads like a menu or stands in one, shouts, stutters, is strewn with symbols, goes on without any
punctuation in a script that has it, or is a notice that sites repeat on every page. A document is rejected when failing
lines held more than ``max_lost`` of its characters, when it has fewer than ``MIN_WORDS`` words, or when it mostly
repeats itself.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.words import SPACE, column_bytes, hash_words, in_one_text, mix, ngram_hashes, slices, text_blocks

MIN_WORDS = 10
MAX_REPEATED = 20  # per cent of words in runs of RUN words found twice or more
RUN = 5
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_NOTICE = re.compile(
    rb"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept cookies"
    rb"|enable javascript|skip to (main )?content|subscribe to our newsletter)\b")
#: A line of so many words without punctuation is no sentence, title or list item; in capitals, half as many shout.
UNBROKEN = 20
#: So many entries make a menu.
MENU = 3
# The marks of all scripts, but for those that set menu entries or references apart.
_MARKS = "".join(c for c in map(chr, range(0x80, 0x12000))
                 if unicodedata.category(c) == "Po" and c not in "\u00a7\u00b6\u00b7\u2020\u2021\u2022")
_PUNCTUATION = re.compile(f"[.!?,;:{_MARKS}]")
#: Letters of other scripts; some of these write whole paragraphs without any mark.
_OTHER_SCRIPT = re.compile("[^\\W\\d_\u0000-\u052f]")
_BETWEEN_ENTRIES = re.compile(r"\s+[|/>\u00b7\u2022\u00bb\u203a\u2192]\s+")
_LINK = re.compile(r"https?://\S+|www\.\S+|\[[^\]]*\]\([^)]*\)")
_ENTRIES = frozenset(
    "home homepage news sport sports weather contact about login logout register search menu sitemap help faq shop cart "
    "account blog forum archive next previous share videos photos gallery events careers services products subscribe "
    "startseite kontakt impressum anmelden suche hilfe nachrichten wetter datenschutz warenkorb "
    "accueil actualit\u00e9s m\u00e9t\u00e9o recherche connexion panier aide boutique "
    "inicio noticias deportes tiempo contacto buscar ayuda tienda carrito".split())
_WHOLE_ENTRIES = _ENTRIES | {"about us", "contact us", "log in", "sign in", "sign up", "site map", "my account", "\u00fcber uns",
                             "plan du site", "nous contacter", "mi cuenta", "mapa del sitio"}

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, lost_share double, kept boolean, clean_text string")


def line_fault(line: bytes) -> str | None:
    """Why a line is not prose: ``symbols``, ``navigation``, ``shouting``, ``stutter``, ``boilerplate`` or ``unbroken``."""
    n = line.count(b" ") + 1
    if sum(line.count(c.encode()) for c in SYMBOLS) * 4 > n:
        return "navigation" if line.count(b"|") * 5 > n else "symbols"
    if n >= 3 and line.count(b"!") * 2 > n and line.upper() == line:
        return "shouting"
    if len(line) < 300 and _NOTICE.search(line):
        return "boilerplate"
    words = line.split()
    if len(words) >= 6 and 3 * sum(map(bytes.__eq__, words, words[1:])) > len(words):
        return "stutter"
    return _form_fault(line.decode("utf-8", "replace"))


def _form_fault(line: str) -> str | None:
    """``navigation``, ``shouting`` or ``unbroken`` for a line whose words do not form sentences."""
    words = line.split()
    links = _LINK.findall(line)
    if len(links) >= MENU and 2 * sum(map(len, links)) > len(line):
        return "navigation"
    if line.isupper() and 2 * len(words) >= UNBROKEN and 2 * sum(map(str.isalpha, line)) > len(line):
        return "shouting"
    if _PUNCTUATION.search(line):
        return None
    entries = _BETWEEN_ENTRIES.split(line.strip())
    if len(entries) >= MENU and all(e[:1].isalpha() and len(e.split()) <= 3 for e in entries):
        return "navigation"
    known = sum(w.lower() in _ENTRIES for w in words)
    # A title such as "News about sport and weather" has small words between; a menu has none.
    if known >= MENU and (known == len(words) or 2 * known >= len(words) and all(w[0].isupper() for w in words)):
        return "navigation"
    return "unbroken" if len(words) >= UNBROKEN and 4 * len(_OTHER_SCRIPT.findall(line)) < len(line) else None


def menu_lines(lines: list[bytes]) -> set[int]:
    """Numbers of the lines in menus with an entry on each line.

    A menu is a run of short lines without punctuation, from the first to the last usual entry. At least ``MENU`` lines
    and half of the run are usual entries, so that titles and other lists stay. Blank lines do not end a run.
    """
    found: set[int] = set()
    run: list[int] = []
    usual: list[int] = []
    for i, raw in enumerate([*lines, b"."]):
        line = raw.decode("utf-8", "replace").strip(" \t\r\v\f*-\u2022\u00b7") if len(raw) < 80 else "."
        if not line:
            continue
        if len(line.split()) <= 3 and not _PUNCTUATION.search(line):
            run.append(i)
            if line.lower() in _WHOLE_ENTRIES:
                usual.append(i)
            continue
        if len(usual) >= MENU:
            menu = [j for j in run if usual[0] <= j <= usual[-1]]
            if 2 * len(usual) >= len(menu):
                found.update(menu)
        run, usual = [], []
    return found


def _repeated_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a run of ``RUN`` words found twice or more in that text."""
    text = np.repeat(np.arange(len(counts)), counts)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(in_one_text(counts, RUN))
    if len(at):
        runs = ngram_hashes(words, RUN)[at]
        _, place, times = np.unique(mix(runs + text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
        again = at[times[place] > 1]
        covered[again] += 1
        covered[again + RUN] -= 1
    return np.bincount(text[np.cumsum(covered)[:-1] > 0], minlength=len(counts))


def _judge(batch: pa.RecordBatch, max_lost: float) -> dict[str, pa.Array]:
    texts = column_bytes(batch, "text")
    totals: list[np.ndarray] = []
    for _, block in text_blocks(texts):
        words, counts = hash_words(block)
        totals.append(np.stack([counts, _repeated_words(words, counts)]))
    n_words, n_repeat = np.concatenate(totals, axis=1)
    chars, symbols, repeats, lost, clean = [], [], [], [], []
    for text in texts:
        raw = np.frombuffer(text or b"", dtype=np.uint8)
        chars.append(int(np.count_nonzero(((raw & 0xC0) != 0x80) & ~SPACE[raw])))
        symbols.append(int(np.count_nonzero(_IS_SYMBOL[raw])))
        seen: set[bytes] = set()
        again, out, gone = 0, [], 0
        lines = (text or b"").split(b"\n")
        menu = menu_lines(lines)
        for i, line in enumerate(lines):
            full = bool(line.strip(b" \t\r\v\f"))
            again += full and line in seen
            if full and (i in menu or line_fault(line)):
                gone += len(line)
            else:
                out.append(line)
            if full:
                seen.add(line)
        repeats.append(again)
        lost.append(gone / max(len(text or b""), 1))
        clean.append(None if text is None else b"\n".join(out))
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED * n_words)
    return {"n_words": n_words, "word_chars": pa.array(chars, pa.int64()), "n_symbols": pa.array(symbols, pa.int64()),
            "n_dup_lines": pa.array(repeats, pa.int64()), "n_repeat_words": n_repeat.astype(np.int64),
            "base_failed": failed, "lost_share": pa.array(lost, pa.float64()),
            "kept": ~failed & (np.array(lost) <= max_lost), "clean_text": pa.array(clean, pa.binary()).cast(pa.string())}


def judge_lines(docs: DataFrame, max_lost: float = 0.4) -> DataFrame:
    """Add to each row the measures of its ``text``, the verdict ``kept`` and ``clean_text`` without failing lines.

    Each row is judged alone, so repeated rows get equal results and an empty table stays empty. A null or
    empty text has no words and is rejected. Input columns named like an added one are replaced; all others
    are kept.
    """
    added = {c.split()[0] for c in COLUMNS.split(", ")}
    rest = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({**{c: batch.column(c) for c in batch.schema.names}, **_judge(batch, max_lost)})

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(run, f"{fields}, {COLUMNS}")
