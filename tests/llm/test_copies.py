import hashlib
import random
from collections import defaultdict

from bankflow.llm import exact_dedup, jaccard_join
from tests.llm.conftest import ODD_TEXTS


def test_groups_of_equal_texts(docs_of, sample_docs):
    docs = docs_of(ODD_TEXTS + ["same"] * 50 + ["Same"]).unionByName(sample_docs.selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars"))
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    found = exact_dedup.copy_groups(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        same = groups[texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_texts_that_share_a_long_start_differ(docs_of):
    docs = docs_of([f"{'x' * 100}{i % 3}" for i in range(30)])
    assert {r.keep_id for r in exact_dedup.copy_groups(docs).collect()} == {27, 28, 29}


def test_repeated_rows_and_rows_without_id(docs_of):
    docs = docs_of([(5, "t"), (5, "t"), (None, "t"), (None, "u"), (None, "u")])
    rows = exact_dedup.copy_groups(docs).collect()
    assert sorted((r.doc_id is None, r.group_size, r.kept) for r in rows) == [(False, 3, False), (False, 3, True), (True, 2, False), (True, 2, True), (True, 3, False)]
    assert exact_dedup.drop_copies(docs.selectExpr("*", "1 as kept")).count() == 2
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def shingles(text):
    for c in "\t\n\v\f\r":
        text = (text or "").replace(c, " ")
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_classes(rows):
    """Smallest id that links reach, from all pairs."""
    sets = [(row.doc_id, shingles(row.text)) for row in rows]
    parent = {doc: doc for doc, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)) and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: (len(s), root(doc)) for doc, s in sets}


def edited_copies():
    """Made-up texts: chains of ever more edited copies around the threshold, and a passage that many share."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage, texts = [word() for _ in range(60)], []
    for _ in range(12):
        words = [word() for _ in range(rng.choice((6, 30, 120)))]
        for _ in range(8):
            texts.append(" ".join(words))
            words = [word() if rng.random() < 0.02 else w for w in words]
    texts += [" ".join(passage + [word() for _ in range(rng.choice((5, 15, 20, 40)))]) for _ in range(40)]
    return texts


def test_near_copies_equal_brute_force(docs_of, sample_docs):
    docs = docs_of(ODD_TEXTS + ["One two", "one\ttwo ", "one two three"] + edited_copies()).unionByName(sample_docs.selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars"))
    expected = brute_force_classes(docs.collect())
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copy_classes(docs).collect()}
    assert found == expected
    assert len({c for _, c in expected.values()}) < len(expected) - 60


def test_one_document_of_each_class_stays(docs_of):
    text = " ".join(f"w{i}" for i in range(100))
    docs = docs_of([text, text + " more", "other", None, ""]).selectExpr("*", "'x' as set_key")
    assert sorted(r.doc_id for r in jaccard_join.drop_near_copies(docs).collect()) == [0, 2, 3, 4]
    assert jaccard_join.near_copy_classes(docs.limit(0)).count() == 0


def test_rows_without_id_or_with_a_shared_one(docs_of):
    words = [f"w{i}" for i in range(200)]
    changed = lambda n: " ".join(["x"] * n + words[n:])
    # The first and last text are linked only through the middle one, which has no id.
    chain = [(1, changed(0)), (None, changed(24)), (3, changed(48))]
    unrelated = [(7, "one two three four five six"), (7, "six five four three two one"), (None, "a b c d e f g"), (None, "g f e d c b a"), (None, None), (None, "")]
    docs = docs_of(chain + unrelated).selectExpr("*", "'x' as body")
    found = jaccard_join.near_copy_classes(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found if r.n_shingles > 100) == [(0, 1), (1, 1), (3, 1)]
    assert len(found) == 9 and sorted(r.component_id for r in found if r.doc_id == 7) == [7, 7]
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted([changed(0)] + [text or "" for _, text in unrelated])
    assert jaccard_join.drop_near_copies(docs_of([(None, changed(0)), (None, changed(0)), (None, changed(2))])).count() == 1
