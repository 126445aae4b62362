"""Language of web pages by Bayesian fusion of what text, markup, address and host say.

The text gives a likelihood for each language. The language that the page declares, the ending of its
address and its host are no proof, but they shift the odds: how much is learnt from the pages themselves,
by summing the text's verdicts over each declared language, and over the other pages of each host, its site and
its suffix. A host with few pages leans on its site, the site on the suffix, the suffix on all pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.sampling import training_sample
from roadpulse.llm.storage import stored
from roadpulse.llm.url_rules import url_host
from roadpulse.llm.words import slices

#: Pages that a broader level counts for when a narrower one is estimated.
PRIOR_PAGES = 5.0
#: Words of a text depend on each other, so their joint evidence counts for less.
TEMPER = 0.2

_HIDDEN = re.compile(r"(?is)<(script|style|nav|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*+>?")
_DECLARED = re.compile(r"(?is)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})")
_WORD = re.compile(r"[^\W\d_]+")


def _features(text: str) -> Counter[str]:
    """Words in lower case, and their endings marked by a star."""
    words = Counter(_WORD.findall(text.lower()))
    ends: Counter[str] = Counter()
    for word, n in words.items():
        ends["*" + word[-3:]] += n
    return words + ends


def visible_text(page: str) -> str:
    """The text of a page without its markup, scripts and menus."""
    return html.unescape(_HIDDEN.sub(" ", page))


def fit_language_words(docs: DataFrame, max_labelled: int = 20_000, n_features: int = 20_000) -> tuple[list[str], dict[str, list[float]]]:
    """Languages, and for each frequent feature its log-likelihood in each of them.

    Learns from at most ``max_labelled`` rows of ``docs`` (``doc_id``, ``text``, ``lang``); null languages are ignored.
    """
    sample = training_sample(docs, docs.where("lang IS NOT NULL").select("doc_id", "lang"), max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen.setdefault(lang, Counter()).update(_features(text or ""))
            rows = [(f, lang, n) for lang, c in seen.items() for f, n in c.items()]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.string(), pa.string(), pa.int64()))], ["feature", "lang", "n"])

    counts = (sample.select("text", "lang").mapInArrow(count, "feature string, lang string, n long")
              .groupBy("feature", "lang").agg(F.sum("n").alias("n")))
    frequent = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.map_from_entries(
        F.collect_list(F.struct("lang", "n"))).alias("by")).orderBy(F.desc("n"), "feature").limit(n_features).collect()
    langs = sorted({lang for r in frequent for lang in r.by})
    if not langs:
        return [], {}
    table = np.array([[r.by.get(lang, 0) for lang in langs] for r in frequent], dtype=float) + 0.5
    logs = np.log(table / table.sum(axis=0))
    return langs, {r.feature: row for r, row in zip(frequent, logs.tolist())}


def _normalised(values: list[Column]) -> list[Column]:
    total = sum(values[1:], values[0])
    return [v / total for v in values]


def identify_languages(pages: DataFrame, docs: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Language of each page: ``page_id``, ``lang``, its probability ``p``, ``text_lang`` by text alone, and ``declared``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``docs`` are documents of known language to learn from. One row
    per page. A page without text, address or declaration gets what the other evidence says, and repeated
    rows get equal results. Without any document of known language, ``lang`` is null.
    """
    langs, words = fit_language_words(docs, max_labelled)
    ids = pages.select("page_id", F.coalesce(url_host("url"), F.lit("")).alias("host"), "html")
    if not langs:
        none = F.lit(None).cast("string")
        return ids.select("page_id", none.alias("lang"), F.lit(0.0).alias("p"), none.alias("text_lang"), none.alias("declared"))
    known = pages.sparkSession.sparkContext.broadcast(words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in slices(batches):
            likely, declared = [], []
            for page in batch.column("html"):
                page = page.as_py() or ""
                found = _DECLARED.search(page)
                declared.append(found[1].lower() if found else "")
                seen = _features(visible_text(page))
                score = np.zeros(len(langs))
                for f in seen.keys() & table.keys():
                    score += seen[f] * np.array(table[f])
                score = np.exp(np.maximum(TEMPER * (score - score.max()), -60))
                likely.append(score / score.sum())
            yield pa.record_batch({"page_id": batch.column("page_id"), "host": batch.column("host"),
                                   "declared": pa.array(declared, pa.string())}
                                  | {f"t{i}": np.array([s[i] for s in likely]) for i in range(len(langs))})

    kind = dict(pages.dtypes)["page_id"]
    each = range(len(langs))
    scores = ", ".join(f"t{i} double" for i in each)
    seen = stored(ids.mapInArrow(read, f"page_id {kind}, host string, declared string, {scores}"), "page-text") \
        .withColumn("site", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))

    def totals(keys: list[str], name: str) -> DataFrame:
        return seen.groupBy(*keys).agg(*[F.sum(f"t{i}").alias(f"{name}{i}") for i in each])

    row = seen.agg(*[F.sum(f"t{i}") for i in each]).first()
    overall = [((row[i] or 0.0) + 1) / (sum(v or 0.0 for v in row) + len(langs)) for i in each]
    # How likely each language's pages are to declare what this page declares.
    said = totals(["declared"], "m").withColumns({f"m{i}": (F.col(f"m{i}") + 0.5) / (overall[i] * (
        sum(v or 0.0 for v in row)) + 1) for i in each})
    joined = seen.join(totals(["suffix", "site", "host"], "h"), ["suffix", "site", "host"]) \
        .join(totals(["suffix", "site"], "d"), ["suffix", "site"]).join(totals(["suffix"], "s"), "suffix").join(said, "declared") \
        .withColumns({f"g{i}": F.lit(overall[i]) for i in each})
    # Each level's share of a language among the other pages, where the broader level counts for some pages.
    for name, broader in ("sg", "ds", "hd"):
        others = sum((F.col(f"{name}{i}") - F.col(f"t{i}") for i in each), F.lit(PRIOR_PAGES))
        joined = joined.withColumns({f"{name}{i}": (F.greatest(F.col(f"{name}{i}") - F.col(f"t{i}"), F.lit(0.0))
                                                    + PRIOR_PAGES * F.col(f"{broader}{i}")) / others for i in each})
    posterior = _normalised([F.col(f"t{i}") * F.col(f"h{i}") * F.col(f"m{i}") for i in each])

    def best(values: list[Column]) -> Column:
        return F.array_max(F.array(*[F.struct(v.alias("p"), F.lit(lang).alias("lang")) for v, lang in zip(values, langs)]))

    return joined.withColumn("best", best(posterior)).select(
        "page_id", F.col("best.lang").alias("lang"), F.col("best.p").alias("p"),
        best([F.col(f"t{i}") for i in each])["lang"].alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))
