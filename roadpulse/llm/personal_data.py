"""Personal data in running text: patterns propose, checksums confirm, nearby words adjust the score.

E-mail and network addresses, payment cards and international phone numbers are reported whenever
their pattern and check hold. Account numbers (IBAN) need their mod-97 check, and phone numbers
without a country code need a word such as "phone" nearby.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import DataFrame

from roadpulse.llm.spans import Span, add_spans

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
NEAR = 40

# Possessive quantifiers and the look-behind keep every pattern linear in the length of the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?(?:[ -][0-9]{2,5}){1,4}(?![0-9A-Za-z.-])")
_CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write to)\b"),
    "ip": re.compile(r"(?i)\b(ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(card|credit|debit|visa|mastercard|payment|expir\w*)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|telephone|mobile|call|fax|whatsapp)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|transfer|konto)\b"),
}
_CONTEXT["local_phone"] = _CONTEXT["phone"]
#: Score of a confirmed match without a supporting word nearby; a word adds 0.3. Reported from 0.5.
_SCORE = {"email": 0.7, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.7, "local_phone": 0.3}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the two check digits of an account number hold."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> list[tuple[int, int]]:
    """Finds the domain first and then reaches back, so that long runs without "@" cost nothing."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        before = text[free:m.start()]
        start = free + len(before.rstrip(_LOCAL_PART))
        if start < m.start():
            found.append((start, m.end()))
            free = m.end()
        else:
            free = m.start() + 1
    return found


def _proposals(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *s) for s in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        # A part above 255 fails whatever its length; int() refuses very long numbers.
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m.group().split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text)
                  if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
        found += [("iban", *m.span()) for m in _IBAN.finditer(text) if mod97(m.group().replace(" ", ""))]
        found += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m.group())) <= 11]
    return found


def _apart(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover, in order and without overlaps."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(s[1:3] for s in spans):
        if found and start < found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def find_personal_data(text: str) -> list[Span]:
    """Every span of personal data in ``text`` with its score."""
    kept: list[Span] = []
    covered: list[tuple[int, int]] = []
    now = KINDS[0]
    for kind, start, end in _proposals(text):
        plain = kind in KINDS[:4]
        if kind != now:
            now, covered = kind, [] if plain else _apart(kept)
        near = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
        score = round(_SCORE[kind] + 0.3 * bool(_CONTEXT[kind].search(near)), 2)
        if not plain:
            # Spans of one kind don't overlap, so only those of earlier kinds can be in the way.
            before = bisect_left(covered, (end,)) - 1
            if score < 0.5 or before >= 0 and covered[before][1] > start:
                continue
        kept.append((kind, start, end, score, plain))
    return kept


def add_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the personal data of each row's ``text``.

    Each row is judged alone, so repeated rows get equal results and an empty table stays empty. A null
    or empty text has no spans. An input column called ``spans`` is replaced; all others are kept.
    """
    return add_spans(docs, find_personal_data, KINDS)
