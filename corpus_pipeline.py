"""Turn raw documents into a training corpus, one stage after the other.

Each stage reads what the one before kept and returns a DataFrame; :func:`run` stores it as Parquet in the
shared checkpoint folder before the next begins, so a lost executor never sends work back past a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.contamination import find_benchmark_text, is_contaminated
from roadpulse.llm.line_quality import judge_lines
from roadpulse.llm.mixing import mix_sources, write_out_mix
from roadpulse.llm.near_duplicates import keep_one_of_each_class
from roadpulse.llm.personal_data import add_personal_data
from roadpulse.llm.spans import mask_spans
from roadpulse.llm.storage import limit_batches, stored
from roadpulse.sources.tables import read_table


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and, where there is such a column, its length."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that are not prose, and documents that fail the quality rules.

    This and all later stages send at most a thousand texts at once to Python; the session keeps that limit.
    """
    limit_batches(spark)
    return _with_text(judge_lines(docs).where("kept"), F.col("clean_text"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = read_table(spark, tables_dir, "benchmark", ["item_id", "text"])
    return find_benchmark_text(docs, benchmark).where(~is_contaminated()).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in the place of the data."""
    return _with_text(add_personal_data(docs), mask_spans("text", "spans"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of the words; column ``copy`` counts the repeats of a document."""
    return write_out_mix(mix_sources(docs)).select(*docs.columns, "copy", "taken")


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    Documents without text go in the first stage. Of rows with the same text one stays, whatever their ids, and null ids are ids
    like any other. An empty table gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
