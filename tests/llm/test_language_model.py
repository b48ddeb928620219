import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bankflow.llm import language_model as lm
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_copies import shingles


def tokens(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words] + [None]


def test_base_score_and_counts_equal_brute_force(docs_of, sample_docs, monkeypatch):
    monkeypatch.setattr(lm, "KNOWN_WORDS", 2000)  # so that some counts come from the list and some from the join
    docs = docs_of(ODD_TEXTS).unionByName(sample_docs.selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars"))
    rows = docs.collect()
    counts = Counter(t for r in rows if r.doc_id % 4 for t in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    assert len(found) == len(rows)
    for row in rows:
        words, got = tokens(row.text), found[row.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in words)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(words), sum(counts[t] > 0 for t in words), total)
        assert math.isclose(got.base_score, base, rel_tol=1e-9) and got.score < 0
    held_out = [r for r in found.values() if not r.in_training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_filter_gives_counts_within_a_level(spark):
    rng = np.random.default_rng(3)
    ngrams = rng.integers(-(2**63), 2**63, 5000, dtype=np.int64)
    counts = np.exp(rng.uniform(0, 12, 5000)).astype(int) + 3
    bits = lm.part_bits(5000, 1)
    parts = {r.part: np.frombuffer(r.filter, np.uint8) for r in lm.build_filter(spark.createDataFrame(list(zip(ngrams.tolist(), counts.tolist())), "ngram long, n long"), bits).collect()}

    def counted(asked):
        names = lm.short_names(asked, bits)
        levels = np.array([lm.levels_in(parts[int(x) >> 32], np.array([x]))[0] for x in names], float)
        return np.where(levels > 0, lm.LEAST_COUNT * lm.LEVEL_FACTOR ** (levels - 1), 0)

    ratio = counts / counted(ngrams.view(np.uint64))
    assert ratio.max() <= lm.LEVEL_FACTOR + 1e-6 and np.mean(ratio >= 1 - 1e-6) > 0.98
    absent = rng.integers(0, 2**63, 20000, dtype=np.int64).view(np.uint64)
    assert np.mean(counted(absent) > 0) < 0.02


def test_rare_ngrams_count_in_a_large_corpus(spark, docs_of):
    filler = spark.range(100, 440).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 100_000).alias("text"))
    few = docs_of(["zebra quagga", "zebra quagga", "quagga zebra", "okapi tapir"]).select("doc_id", "text")
    rows = {r.doc_id: r for r in lm.score_texts(few.unionByName(filler), ~F.col("doc_id").isin(2, 3)).where("doc_id < 100").collect()}
    assert rows[0].train_tokens > 1 << 25
    assert rows[0].score > rows[2].score + 0.1 > rows[3].score + 0.2


def test_no_training_rows_and_empty_tables(docs_of):
    docs = docs_of(["a b", None]).withColumn("score", F.lit(1))
    rows = lm.score_texts(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]
    assert all(math.isfinite(r.score) and r.base_score == 0 for r in rows)
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_long_texts_are_hashed_alike_in_blocks(monkeypatch):
    import pyarrow as pa

    from bankflow.llm import words

    rng = random.Random(5)
    text = " ".join("".join(rng.choice("abcé") for _ in range(rng.choice((1, 5, 300)))) for _ in range(2000))
    whole = words.word_hashes(pa.array([text, None, text.upper().replace("É", "é")]))
    monkeypatch.setattr(words, "BLOCK_BYTES", 100)
    parts = words.word_hashes(pa.array([text, None, text]))
    assert (whole[0] == parts[0]).all() and whole[1].tolist() == parts[1].tolist() == [0, 2000, 2000, 4000]
    assert len(set(whole[0].tolist())) == len(set(text.split())) and shingles("a b") == {("a", "b")}
