"""Marked stretches of text: their column type, textual form and removal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadpulse.llm.words import slices

#: kind, start, end (code points, end exclusive), score, and whether a plain pattern alone settles it.
Span = tuple[str, int, int, float, bool]

SPANS = "array<struct<kind:string,start:int,end:int,score:double,plain:boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("score", pa.float64()), ("plain", pa.bool_())]))


def add_spans(docs: DataFrame, find: Callable[[str], list[Span]], kinds: Sequence[str], name: str = "spans") -> DataFrame:
    """Add column ``name`` with what ``find`` returns for each ``text`` (null as empty), by start and then kind."""
    place = {kind: i for i, kind in enumerate(kinds)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text"):
                found = find(text.as_py() or "")
                found.sort(key=lambda s: (s[1], place[s[0]], s[2]))
                rows.append([dict(zip(("kind", "start", "end", "score", "plain"), s)) for s in found])
            columns = {c: batch.column(c) for c in batch.schema.names if c != name}
            yield pa.record_batch({**columns, name: pa.array(rows, _ARROW)})

    rest = docs.drop(name)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(run, f"{fields}, `{name}` {SPANS}")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_plain(spans: Column, kind: str) -> Column:
    """How many spans of ``kind`` a plain pattern settles."""
    return F.size(F.filter(spans, lambda s: s["plain"] & (s["kind"] == kind))).cast("long")


def masked(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans count as one, under the first kind."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.udf(StringType(), useArrow=True)
def mask_spans(text: str | None, spans: list | None) -> str | None:
    """Column form of :func:`masked`; a null text stays null."""
    return text if text is None or not spans else masked(text, [(s["kind"], s["start"], s["end"]) for s in spans])
