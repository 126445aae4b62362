import pytest

from roadpulse.llm.mixing import mix_sources, write_out_mix


def targets(sizes, weights=(1, 2, 3), limit=3):
    """Share the total by weight; what is over a source's limit is shared again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        out = {s: limit * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and out[s] > limit * sizes[s]}
        if not over:
            return out
        full |= over


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_each_source_meets_its_target(spark):
    rows = [(i, "w " * (i % 17), "b" if i % 3 else None, "x") for i in range(400)]
    rows += [(1000 + i, "w\t" * 5, "a", "x") for i in range(4)] + [(2000, "w " * 900, "c", "x"), (2001, None, "d", "x")]
    got = mix_sources(docs_of(spark, rows)).collect()
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken in {n * r["size"] for n in range(4)}
    want = targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    largest = {s: max(r["size"] for r in got if r.source == s) for s in sizes}
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1 for s in sizes)


@pytest.mark.parametrize("same", [1, None])
def test_repeated_rows_are_taken_whole_and_near_the_target(spark, same):
    rows = [(same, "a b c", "s", None)] * 100 + [(same, "d " * 600, "t", None)]
    mixed = mix_sources(docs_of(spark, rows).repartition(5), weights=(2, 9))
    got = [r for r in mixed.collect() if r.source == "s"]
    assert len(got) == 100 and {r.taken for r in got} == {0, 3}
    assert abs(sum(r.taken for r in got) - got[0].target) <= 1.5


def test_reruns_agree(spark):
    docs = docs_of(spark, [(i % 50, "w " * (i % 9), "b" if i % 3 else "c", None) for i in range(300)])
    first, again = (sorted((r.doc_id, r["size"], r.source, r.taken) for r in mix_sources(d).collect())
                    for d in (docs.repartition(2), docs.repartition(7)))
    assert first == again


def test_written_documents_are_whole(spark):
    texts = {i: f" a{i}\n b  c " for i in range(40)} | {40: "long " * 200_000}
    mixed = mix_sources(docs_of(spark, [(i, t, "s" if i % 4 else "t", None) for i, t in texts.items()]))
    want = {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    got = {}
    for r in write_out_mix(mixed).collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
        assert r.text == texts[r.doc_id]
    assert got == want


def test_empty_table(spark):
    assert mix_sources(docs_of(spark, [])).collect() == []
