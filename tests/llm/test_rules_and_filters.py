import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankflow.llm import quality_classifier as qc
from bankflow.llm import quality_rules as qr
from bankflow.llm import url_filter as uf
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}),
    }


def test_statistics_equal_brute_force(docs_of, sample_docs):
    docs = docs_of(ODD_TEXTS + ["a b c a b c", "a a a a", "x y z\nx y z\n \n", "# | <b> a b a b a"]).unionByName(sample_docs.selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in qr.rule_report(docs).collect():
        want = expected_statistics(texts[row.doc_id])
        assert {k: row[k] for k in want} == want
        assert row.base_failed == (want["n_words"] < 50 or 2 * want["n_repeat_words"] > want["n_words"])
        assert not (row.base_failed and row.kept)


def test_cascade_puts_cheap_and_sharp_rules_first(docs_of):
    docs = docs_of(["short"] * 9 + ["one two three " * 40])
    order = [rule.name for rule in qr.cascade_order(docs)]
    assert order.index("too_short") < order.index("repeated_phrases")
    judged = qr.apply_rules(docs.withColumn("n_words", F.lit(0))).groupBy("failed_rule").count().collect()
    assert dict(map(tuple, judged)) == {"too_short": 9, "repeated_phrases": 1}
    assert qr.rule_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.com/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
    ("http://a.net/es/?x=://b/fr/", "a.net", "/es/", "net/es/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("x://?q", "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_site_rules(spark, url, host, path, rule, verdict):
    row = uf.judge_urls(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")).first()
    assert tuple(row)[:5] == (1, host, path, rule, verdict)


def test_mined_rules_reach_other_pages_of_a_blocked_site(spark):
    urls = [f"http://pills.example.com/en/{i}" for i in range(90)] + ["http://pills.example.com"] + [f"http://www.good{i % 9}.org/en/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in uf.judge_urls(pages).collect()}
    assert rows[90].rule is None and rows[90].verdict == "block"
    assert {rows[i].verdict for i in range(91, 291)} == {"allow"}
    assert uf.judge_urls(pages.limit(0)).count() == 0


def test_classifier_on_held_out_documents(spark, docs_of):
    # Made-up prose, and made-up junk of capitals and symbols.
    good = [" ".join(f"{'abcdefghij'[(i * k) % 10]}word{(i * 7 + k) % 50}" for k in range(40)) for i in range(150)]
    junk = [" ".join(f"BUY{k % (i % 5 + 2)}$$$" for k in range(40)) for i in range(150)]
    docs = docs_of(good + junk + ODD_TEXTS).withColumn("kept", F.lit(7))
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id long, quality int")
    rows = {r.doc_id: r for r in qc.score_quality(docs, labels).collect()}
    assert len(rows) == docs.count()
    unseen = [i for i in range(300) if i % 3 == 0]
    assert sum(rows[i].kept == (i < 150) for i in unseen) >= 0.97 * len(unseen)
    kept = qc.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, r in rows.items() if r.kept}


def test_classifier_without_labels_keeps_everything(spark, docs_of):
    docs = docs_of(["one", None])
    assert qc.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 2
    assert qc.score_quality(docs.limit(0), spark.createDataFrame([(1, None)], "doc_id long, quality int")).count() == 0


def test_views_teach_each_other(spark):
    # Made-up texts. Labels know only one kind of junk; the other kind comes from the same source, without labels.
    prose = lambda i: " ".join(f"word{(i * 7 + k) % 50}" for k in range(40))
    known_junk, new_junk = (lambda i: " ".join(f"BUY{k % (i % 5 + 2)}$$$" for k in range(40))), (lambda i: " ".join(f"{a}~ {b}~" for a, b in zip(prose(i).split()[:20], known_junk(i).split())))
    rows = [(i, prose(i), "en", "press", 300) for i in range(300)] + [(300 + i, known_junk(i), "en", "spam", 300) for i in range(300)]
    rows += [(600 + i, new_junk(i), "en", "spam", 300) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)] + [(600, None), (601, 0), (601, 1)], "doc_id long, quality int")
    junk = qc.text_features(pa.array([new_junk(3)]))[0]
    alone, taught = (junk @ weights[:-1] + weights[-1] for weights in (qc.train(docs, labels, rounds=rounds)[0] for rounds in (0, 2)))
    assert taught < -2 < -1 < alone
