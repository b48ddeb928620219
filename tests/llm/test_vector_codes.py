import math
import random

import pytest

from bankflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def made_up_vectors(n, size=8, seed=2):
    """Vectors around a few centres; a third of them are equal."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(9)]
    return [(i * 3, centres[0] if i % 3 == 0 else [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], i % 4 or None, "old") for i in range(n)]


def brute_force(rows, rounds):
    """Plain Lloyd rounds over whole numbers, one part at a time."""
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    width, codes, errors, books = len(rows[0][1]) // 4, [""] * len(rows), [0] * len(rows), []
    for p in range(4):
        parts = [v[p * width : (p + 1) * width] for _, v in rows]
        book = [part for _, part in sorted(((i, v), part) for (i, v), part in zip(rows, parts))][:256]
        nearest = lambda part: min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))
        for _ in range(rounds):
            members = {}
            for part in parts:
                members.setdefault(nearest(part)[1], []).append(part)
            for e, held in members.items():
                book[e] = [sum(x) // len(held) for x in zip(*held)]
        for k, part in enumerate(parts):
            distance, e = nearest(part)
            codes[k] += f"{e:02x}"
            errors[k] += distance
        books.append(book)
    return [(i, code, error) for (i, _), code, error in zip(rows, codes, errors)], books


@pytest.mark.parametrize("n", [30, 400])
def test_codes_equal_brute_force(spark, n, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNED_ROWS", 7)
    odd = [(5, None, 1, ""), (7, [1.0, None] * 4, 1, ""), (8, [float("nan")] * 8, 1, ""), (10, [float("-inf")] * 8, None, "")]
    vectors = spark.createDataFrame(made_up_vectors(n) + odd, SCHEMA).repartition(5)
    codes, books = vector_codes.compress_vectors(vectors, "vec_id", "embedding")
    kept = [(r.vec_id, r.embedding) for r in vectors.collect() if r.vec_id % 3 == 0]
    expected, expected_books = brute_force(kept, vector_codes.ROUNDS)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == sorted(expected)
    assert books.tolist() == expected_books


def test_large_components_repeated_ids_and_no_rows(spark):
    rows = [(1, [3e6, -3e6] * 4, None, ""), (1, [3e6, -3e6] * 4, None, ""), (None, [0.0] * 8, 2, "")]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    assert sorted((r.code, r.error) for r in codes.collect()) == [("00000000", 0), ("00000000", 0), ("02020202", 0)]
    empty, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).limit(0), "vec_id", "embedding")
    assert empty.count() == 0 and books.shape == (4, 0, 0)
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 8, 1, ""), (2, [1.0] * 4, 1, "")], SCHEMA), "vec_id", "embedding")


def test_report_sums_errors_by_label(spark):
    rows = vector_codes.code_report(spark.createDataFrame(made_up_vectors(400), SCHEMA)).collect()
    vectors = {i: label for i, _, label, _ in made_up_vectors(400)}
    for row in rows:
        assert row.label_error == sum(r.error for r in rows if vectors[r.vec_id] == vectors[row.vec_id])
    assert len({r.codebooks_sha256 for r in rows}) == 1 and len(rows) == 400
