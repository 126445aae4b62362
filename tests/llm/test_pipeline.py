"""The corpus pipeline from stage to stage. All documents, the address and the benchmark item are made up for the test."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(pick, n=14):
    return " ".join(f"{pick.choice(['bridge', 'river', 'tower', 'market', 'harbour', 'garden'])}{pick.randrange(9999)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def documents():
    pick = random.Random(1)
    prose = {i: "\n".join(sentence(pick) for _ in range(6)) for i in range(40)}
    return prose | {
        50: "Home | News | Sport | Weather | Contact\n" + prose[1].replace("bridge", "old bridge"),  # prose under a menu
        51: "Home | News | Sport | Weather | Contact\nHome\nNews\nSearch\nLogin\nHelp",
        52: prose[2] + " One more word here.",  # a near copy
        53: "\n".join(sentence(pick) for _ in range(2)) + "\n" + ITEM,
        54: "\n".join(sentence(pick) for _ in range(6)) + "\nWrite to jane@post.example for more.",
        55: None, 56: "",
    }


ITEM = " ".join(f"question{i}" for i in range(20)) + "."


@pytest.fixture()
def tables(spark, documents, tmp_path):
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in documents.items()] + [(None, documents[3], None, None, 7)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_do_their_work_on_what_is_left(spark, documents, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in STAGES:
        docs = stage(spark, docs, tables)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        if name != STAGES[-1][0]:
            assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    quality, copies, benchmark, masked, _ = (left[name] for name, _ in STAGES)
    assert set(documents) - set(quality) == {51, 55, 56}
    assert quality[50] == documents[50].split("\n", 1)[1] and quality[1] == documents[1]
    assert set(quality) - set(copies) == {3, 52}  # the copy without an id comes first
    assert set(copies) - set(benchmark) == {53}
    assert masked[54] == documents[54].replace("jane@post.example", "[EMAIL]") and masked[1] == documents[1]


def test_the_mix_holds_whole_documents(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == [*[c.split()[0] for c in SCHEMA.split(", ")], "copy", "taken"]
    rows = found.collect()
    assert rows and all(r.taken == max(o.copy for o in rows if o.doc_id == r.doc_id) * len(r.text.split()) for r in rows)


def test_a_corpus_without_documents(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
