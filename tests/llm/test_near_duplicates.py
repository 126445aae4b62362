import random

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each
from roadpulse.llm import near_duplicates
from roadpulse.llm.components import connected_components
from roadpulse.llm.near_duplicates import link_near_duplicates, prefix_depth, shared_shingles


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, similarity):
    """Compare every two different texts; classes are what links hold together."""
    texts = sorted({" ".join(t.split()) for _, t in rows if t and t.split()})
    sets = [shingles(t) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= similarity * len(a | sets[j]) - 1e-9:
                links[i] += 1
                links[j] += 1
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    place = {t: i for i, t in enumerate(texts)}
    least = {}
    for doc, text in rows:
        if text and text.split():
            r = root[place[" ".join(text.split())]]
            least[r] = min(least.get(r, doc), doc)
    return {doc: (least[root[place[" ".join(t.split())]]], links[place[" ".join(t.split())]]) if t and t.split() else (doc, 0)
            for doc, t in rows}


def near_copies(seed, groups, size, words=60):
    pick = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{pick.randrange(3000)}" for _ in range(words)]
        for _ in range(pick.randrange(1, size)):
            text = list(base)
            for _ in range(pick.randrange(0, 2)):
                text[pick.randrange(len(text))] = f"new{pick.randrange(10**6)}"
            rows.append((len(rows), " ".join(text)))
    return rows


def test_classes_and_links_equal_brute_force(spark):
    rows = near_copies(1, 25, 9) + [(900, "one two"), (901, "one  two"), (902, ""), (903, None), (904, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.class_id, r.n_links) for r in link_near_duplicates(docs, recall=0.999999).collect()}
    assert got == expected(rows, 0.8)


def test_large_clusters_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    rows = near_copies(2, 2, 60)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in link_near_duplicates(docs, recall=0.999999).collect()}
    assert got == expected(rows, 0.8)


def test_shared_shingles_in_slices(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_COLUMNS_AT_ONCE", 5)
    pick = np.random.default_rng(0)
    sets = [np.unique(pick.integers(0, 40, 15)).astype(np.uint64) for _ in range(9)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = shared_shingles(sets)
    np.fill_diagonal(got, 0)
    np.fill_diagonal(want := np.array(want), 0)
    assert (got == want).all()


def test_prefix_shortens_until_the_recall_is_reached():
    depths = [prefix_depth(0.8, recall) for recall in (0.5, 0.99, 0.999, 0.999999)]
    assert depths == sorted(depths, reverse=True) and depths[0] > depths[-1]


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)}
    assert {r.node: r.root for r in got.collect()} == want


def test_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 1), (4, "a b c d e f", 2)], "doc_id long, text string, key int")
    assert {(r.doc_id, r.class_id, r.n_copies) for r in link_near_duplicates(docs).collect()} == {(None, None, 2), (4, None, 2)}
    assert link_near_duplicates(docs.where(F.lit(False))).collect() == []


def test_texts_that_share_an_id_keep_their_own_links(spark):
    rows = near_copies(3, 12, 7)
    want = expected(rows, 0.8)
    for shared in (None, 5):
        docs = spark.createDataFrame([(shared, text) for _, text in rows] * 2, "doc_id long, text string").repartition(3)
        got = link_near_duplicates(docs, recall=0.999999).collect()
        assert {(r.doc_id, r.class_id) for r in got} == {(shared, shared)}
        assert sorted(r.n_links for r in got) == sorted([links for _, links in want.values()] * 2)


def test_repeated_rows_meet_once(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(base))] * 300 + [(2, " ".join([*base[:-1], "new"]))]
    compare = near_duplicates._compare

    def few(table, similarity):
        assert table.num_rows == 2
        return compare(table, similarity)

    monkeypatch.setattr(near_duplicates, "_compare", few)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {(r.doc_id, r.class_id, r.n_links, r.n_copies) for r in link_near_duplicates(docs).collect()}
    assert got == {(1, 1, 1, 300), (2, 1, 1, 1)}


def test_one_row_of_each_class_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "w"), (2, a + " new", "x"), (3, b, "x"), (3, c, "x"), (None, b, "y"),
            (None, b + " new", "y"), (None, "other words", None), (None, "other words", None), (7, None, "z"), (8, " ", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = keep_one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    kept = [tuple(r) for r in got.collect()]
    assert len([r for r in kept if r[1] in (b, b + " new")]) == 1
    assert sorted((r for r in kept if r[1] not in (b, b + " new")), key=str) == sorted(
        [(1, a, "w"), (3, c, "x"), (None, "other words", None), (7, None, "z"), (8, " ", "z")], key=str)


def test_recall_at_the_default_setting_and_growth_with_shared_boilerplate(spark, monkeypatch):
    """Pairs near the threshold among texts that all share a third of their words; only near copies may meet."""
    pick = random.Random(11)
    boilerplate = [f"notice{i}" for i in range(40)]
    rows = []
    for group in range(400):
        base = [f"w{pick.randrange(10**6)}" for _ in range(80)]
        for copy in range(2):
            text = list(base)
            for place in range(pick.randrange(2) * copy):
                text[20 + 40 * place] = f"new{group}"
            rows.append((len(rows), " ".join(boilerplate + text)))
    compare = near_duplicates._compare

    def counted(table, similarity):
        assert table.num_rows <= 40
        return compare(table, similarity)

    monkeypatch.setattr(near_duplicates, "_compare", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.n_links for r in link_near_duplicates(docs).collect()}
    want = {doc: links for doc, (_, links) in expected(rows, 0.8).items()}
    assert sum(got.values()) >= 0.97 * sum(want.values()) > 0
