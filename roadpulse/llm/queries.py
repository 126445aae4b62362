"""The corpus operators applied to stored tables; each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.contamination import find_benchmark_text, is_contaminated, words_hit
from roadpulse.llm.line_quality import judge_lines
from roadpulse.llm.main_text import extract_main_text
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.near_duplicates import link_near_duplicates
from roadpulse.llm.page_language import identify_languages
from roadpulse.llm.personal_data import add_personal_data
from roadpulse.llm.repeats import cut_repeated_passages
from roadpulse.llm.secret_scan import add_secrets
from roadpulse.llm.spans import count_plain, spans_text
from roadpulse.llm.toxicity import add_severity, fit_severity
from roadpulse.llm.url_rules import judge_urls
from roadpulse.llm.whitening import whiten
from roadpulse.sources.tables import read_table

#: Which parts of the web the corpus takes: host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages of 20 words or more, and a digest of the rest."""
    found = cut_repeated_passages(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"),
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
                        F.size("passages").cast("long").alias("n_passages"))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    plain = spans_text(F.filter("spans", lambda s: s["plain"]))
    return found.select("doc_id", *[count_plain(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(plain.cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts and places of the personal data in its text."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return _span_report(add_personal_data(docs).drop("text"), ["email", "ip", "card", "phone"])


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts and places of the passwords, keys and tokens in its text."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return _span_report(add_secrets(docs).drop("text"), ["assign", "access", "hex"])


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what its lines are made of and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return judge_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept", "lost_share")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the address rule that decides and whether the page may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url"])
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it stands in the benchmark and which items it repeats."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"])).drop("text")
    return found.select("doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its class of near duplicates and how many different texts it is linked to."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its most probable language."""
    return identify_languages(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]),
                              read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"]))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how severe its toxic language is expected to be, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    model = fit_severity(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]))
    return add_severity(docs, model).select("doc_id", "severity", "p_toxic", "toxic")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its article as plain text."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, its place along the 16 leading principal components."""
    return whiten(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
