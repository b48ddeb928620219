from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bankflow.llm import source_mixing as sm


def filled(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = {s: left * weight[s] / sum(weight[t] for t in names if t not in full) for s in names if s not in full}
        over = [s for s, t in rest.items() if t > most * sizes[s] + 1e-9]
        if not over:
            return full | rest
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"é": 10, "b": 1000, None: 50, "": 7, "z": 3000}, {"a": 5}, {"a": 0, "b": 10}])
def test_targets(spark, sizes):
    rows = sm.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == filled(sizes)


def test_taken_words_meet_the_targets(docs_of):
    rows = [(i, "w " * (i * 37 % 900), ["a", "b", "c", None, "d"][min(i % 9, 4)]) for i in range(400)] + [(400, None, "a"), (401, "", "e"), (401, "same id", "a"), (401, "same id", "a")]
    docs = docs_of(rows).withColumn("target", F.lit("x"))
    found = sm.words_taken(docs).collect()
    assert len(found) == len(rows)
    sources, taken = defaultdict(int), defaultdict(int)
    names = {(i, len((t or "").split())): s for i, t, s in rows}
    for row in found:
        source = names[row.doc_id, row["size"]]
        sources[source] += row["size"]
        taken[source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
        assert len(row.slots) == -(-row.taken // max(1, row["size"]))
    for source, target in filled(sources).items():
        assert abs(taken[source] - target) <= 1
    assert sorted(map(tuple, found)) == sorted(map(tuple, sm.words_taken(docs.repartition(5)).collect()))
    assert sm.words_taken(docs.limit(0)).count() == 0


def test_every_stretch_of_the_schedule_has_the_mix(spark):
    targets = spark.createDataFrame([("a", 60_000, 50_000.0), ("b", 60_000, 30_000.0), ("c", 60_000, 20_000.0), ("tiny", 1, 1.0)], "source string, source_size long, target double")
    slots = sm.slot_schedule(sm.source_blocks(targets)).orderBy("slot").collect()
    assert len({r.slot for r in slots}) == len(slots)
    assert {r.source for r in slots} == {"a", "b", "c", "tiny"}
    for at in range(0, 900, 100):
        part = [r.source for r in slots[at : at + 100]]
        assert abs(part.count("a") - 50) <= 3 and abs(part.count("b") - 30) <= 3
    for source in "abc":
        assert sorted(r.block for r in slots if r.source == source) == list(range(sum(r.source == source for r in slots)))


def test_whole_documents(docs_of):
    docs = docs_of([(i, "w " * 50, "a") for i in range(60)] + [(100 + i, "w " * 50, "b") for i in range(60)] + [(300, None, "a")])
    mixed = sm.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 120) <= 1 and abs(counts["b"] - 60) <= 1


def test_every_stretch_of_the_mixed_documents_has_the_mix(docs_of):
    docs = docs_of([(i, "w " * 128, "ab"[i % 2]) for i in range(1200)])
    order = [r["source"] for r in sm.mix_documents(docs).collect()]
    share = order.count("a") / len(order)
    assert 0.6 < share < 0.75
    assert all(abs(order[at : at + 200].count("a") - 200 * share) <= 40 for at in range(0, len(order) - 200, 200))
