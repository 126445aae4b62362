import random

from roadpulse.llm.repeats import cut_repeated_passages


def expected(rows, length):
    """Every window in reading order; those seen before are taken out."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").split(" ") if text else []
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        out[doc] = (len(words), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def check(spark, rows, length, seed, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = cut_repeated_passages(docs, length, seed).collect()
    want = expected(rows, length)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.kept) for r in got} == want
    for r in got:
        assert r.n_words - len(r.kept.split()) == sum(p.end - p.start for p in r.passages)


def test_random_texts_with_copied_parts(spark):
    pick = random.Random(5)
    passages = [[f"w{pick.randrange(40)}" for _ in range(pick.randrange(4, 30))] for _ in range(12)]
    rows = []
    for doc in range(120):
        words = []
        for _ in range(pick.randrange(0, 5)):
            words += pick.choice(passages) if pick.random() < 0.6 else [f"w{pick.randrange(40)}" for _ in range(9)]
        rows.append((doc, " ".join(words)))
    check(spark, rows, 8, 3)


def test_few_different_words_make_many_ties(spark):
    pick = random.Random(6)
    rows = [(doc, " ".join(pick.choice("ab") for _ in range(pick.randrange(0, 40)))) for doc in range(60)]
    check(spark, rows, 6, 2)


def test_nulls_repeated_rows_and_one_long_text(spark):
    text = " ".join(f"word{i}" for i in range(30))
    long = " ".join(f"v{i % 5000}" for i in range(200_000))
    rows = [(None, text), (1, text), (1, text), (2, None), (3, ""), (4, "x " + text), (5, long)]
    check(spark, rows, 20, 8)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, doc string, tag string, marks string, n_words int")
    assert cut_repeated_passages(docs).collect() == []
