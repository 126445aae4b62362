"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block, such as a paragraph or heading, becomes a line. Menus, notices and other parts that
their element or its names mark as no content become lines of length zero. Text lengths are summed
over windows of some lines. Where the sums surge, the main text begins, and where they dive, it ends. The stretch with
the most text shows which part of the page is the article; short lines of that part belong to it too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.words import slices

WINDOW = 3
#: Characters in a window at which the text surges; on pages with little text, half of the fullest window.
SURGE = 80
#: Share of the stretch's text that a part of the page must hold to be its home.
HOME = 0.8

_TAG = re.compile(r"""(?s)<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|[!?/][^>]*+>?)""")
_ATTRIBUTE = re.compile(r"""(?i)(?<![\w-])(class|id|role|style|hidden|aria-hidden)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML elements by what they do to the text.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
                    "strike strong sub sup time tt u var wbr img".split())
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_NEVER = frozenset("nav aside footer noscript template button select dialog menu svg object canvas video audio label legend".split())
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Words in names and roles of elements that hold no content, whatever lies inside.
_NO_CONTENT = frozenset("ad ads advert advertisement adverts advertising sponsor sponsored promo promotion cookie cookies consent gdpr "
                        "comment comments disqus respond replies breadcrumb breadcrumbs share sharing newsletter subscribe popup "
                        "modal paywall related recommended nav navbar navigation menu footer pagination pager toolbar "
                        "contentinfo complementary search alert notice copyright".split())
# Those that also tell apart articles that are not the page's own.
_NO_ARTICLE = frozenset("ad advert sponsored promo comment comments related recommended".split())
# Words in names of elements that may also enclose the article.
_AROUND = frozenset("sidebar banner header masthead widget widgets login signup social form".split())
_ARTICLE = ("article", "main")

_OPEN, _SOFT, _HARD = range(3)


@dataclass
class _Line:
    text: str
    home: int
    fault: int
    in_form: bool
    linked: int
    tag: str


@dataclass
class _Page:
    """Lines of a page, and for each part of it the part around it and whether it is an article."""

    lines: list[_Line] = field(default_factory=list)
    around: list[int] = field(default_factory=lambda: [-1])
    articles: set[int] = field(default_factory=set)


def _fault(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element holds no content by its name, or may hold none by the names that the page gives it."""
    if name in _NEVER:
        return _HARD
    fault = _SOFT if name == "header" and not in_article else _OPEN
    if not attributes or name in ("html", "body"):
        return fault
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            return _HARD
        if key in ("class", "id", "role"):
            words = {w.lower() for w in _NAME.findall(value)}
            if words & (_NO_ARTICLE if name in _ARTICLE else _NO_CONTENT):
                return _HARD
            if words & _AROUND and not (in_article and words & {"header"}):
                fault = _SOFT
    return fault


def read_page(page: str) -> _Page:
    """Strip the markup of ``page``, in time proportional to its length."""
    found = _Page()
    #: Open elements: name, fault, part of the page, whether inside an article and inside a form.
    stack: list[tuple[str, int, int, bool, bool]] = [("", _OPEN, 0, False, False)]
    still_open: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0
    block = ""

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            _, fault, home, _, in_form = stack[-1]
            found.lines.append(_Line(text, home, fault, in_form, linked, block))
        pieces.clear()
        linked = 0

    def close(name: str) -> None:
        while True:
            last = stack.pop()[0]
            still_open[last] -= 1
            if last == name:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if still_open["a"] else 0

    while (tag := _TAG.search(page, at)) is not None:
        add(page[at:tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "br":
            pieces.append("\n")
            continue
        marked = name in _INLINE and not tag[1] and _fault(name, tag[3], stack[-1][3]) > stack[-1][1]
        if name not in _INLINE or marked or tag[1] and still_open["!" + name]:
            end_line()
            block = name
        if tag[1]:
            if still_open["!" + name]:
                close("!" + name)
            elif still_open[name]:
                close(name)
            continue
        if name in _RAW:
            end = re.compile(rf"(?i)</{name}(?=[\s/>])").search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in _VOID:
            continue
        if name not in _INLINE and still_open["p"]:
            close("p")
        _, fault, home, in_article, in_form = stack[-1]
        own = _fault(name, tag[3], in_article)
        if name in _ARTICLE and fault == _SOFT:
            fault = _OPEN
        if name not in _INLINE | _HEADINGS | {"html", "body", "p"}:
            found.around.append(home)
            home = len(found.around) - 1
            if name in _ARTICLE:
                found.articles.add(home)
        # A marked inline element is kept apart from plain ones of its name, so that its end is recognised.
        name = "!" + name if marked else name
        stack.append((name, max(fault, own), home, in_article or name in _ARTICLE, in_form or name == "form"))
        still_open[name] += 1
    add(page[at:])
    end_line()
    return found


def _stretches(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """From each surge of the windowed text lengths to the dive that follows it, end exclusive."""
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    surge = min(SURGE, max(sums, default=0) / 2)
    start = None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= surge and total:
            start = i
        elif start is not None and total < surge:
            yield start, min(i + WINDOW - 1, len(lengths))
            start = None


def _home(page: _Page, lengths: list[int], stretch: range) -> int:
    """The part of the page that holds the stretch: an article, or else the smallest part with nearly all of its text."""
    held = [0] * len(page.around)
    for i in stretch:
        held[page.lines[i].home] += lengths[i]
    for part in range(len(held) - 1, 0, -1):
        held[page.around[part]] += held[part]
    home = 0
    for part in range(1, len(held)):  # parts are numbered from the outside inwards
        if page.around[part] == home and held[part] >= HOME * held[0]:
            home = part
            if part in page.articles and not any(held[a] >= HOME * held[0] for a in page.articles if a > part):
                break
    return home


def _menus(lines: list[_Line]) -> set[int]:
    """Lines that stand with at least two others of which most is links."""
    found, run = set(), []
    for i, line in enumerate(lines):
        run = [*run[-2:], i] if 2 * line.linked > len(line.text) else []
        if len(run) >= 3:
            found.update(run)
    return found


def main_text(page: str) -> str:
    """The article of an HTML page as plain text, its blocks joined by one space."""
    found = read_page(page)
    lines = [line for line in found.lines if line.fault == _OPEN] or [line for line in found.lines if line.fault == _SOFT]
    outside = [line for line in lines if not line.in_form]
    # Some sites wrap whole pages in a form.
    if 2 * sum(len(line.text) for line in outside) >= sum(len(line.text) for line in lines):
        lines = outside
    kept, menus = set(map(id, lines)), _menus(found.lines)
    lengths = [max(len(line.text) - line.linked, 0) if id(line) in kept else 0 for line in found.lines]
    best = max(_stretches(lengths), key=lambda s: sum(lengths[slice(*s)]), default=None)
    if best is None:
        return ""
    home = _home(found, lengths, range(*best))
    inside = [part == home for part in range(len(found.around))]
    for part in range(home + 1, len(inside)):
        inside[part] = inside[found.around[part]]
    begins = next((i for i, line in enumerate(found.lines) if inside[line.home]), 0)
    text = []
    for i, line in enumerate(found.lines):
        if id(line) not in kept or i in menus:
            continue
        # Beside its home, the article has its heading and long lines; without a home, all between surge and dive but links.
        if home and inside[line.home] or best[0] <= i < best[1] and (
                i < begins and line.tag in _HEADINGS or lengths[i] >= SURGE or not home and 2 * line.linked <= len(line.text)):
            text.append(line.text)
    return " ".join(text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``.

    Character references are decoded, white space within a block becomes one space, and blocks follow each other in page order
    with one space between them. A null or empty page, or one without content, gives an empty text. Each row is read
    alone, so repeated rows get equal results and an empty table stays empty. An input column called ``text`` is
    replaced; all others are kept.
    """
    rest = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 50):
            text = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.record_batch({**{c: batch.column(c) for c in batch.schema.names}, "text": pa.array(text, pa.string())})

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(run, f"{fields}, text string")
