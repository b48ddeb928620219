import random
from functools import lru_cache

import pytest

from bankflow.llm import line_dedup as ld
from tests.llm.conftest import ODD_TEXTS


def edits(x, y):
    @lru_cache(None)
    def d(i, j):
        if not i or not j:
            return i + j
        return min(d(i - 1, j) + 1, d(i, j - 1) + 1, d(i - 1, j - 1) + (x[i - 1] != y[j - 1]))

    return d(len(x), len(y))


def changed(rng, line, n):
    for _ in range(n):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "q", line[at : at + 1] + "é", "z"]) + line[at + 1 :]
    return line


def test_edit_limit_equals_brute_force():
    rng = random.Random(1)
    for _ in range(3000):
        x = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 9)))
        y = changed(rng, x, rng.randrange(4)) if rng.random() < 0.7 else "".join(rng.choice("ab") for _ in range(rng.randrange(9)))
        for limit in range(4):
            assert ld.within_edits(x, y, limit) == (edits(x, y) <= limit), (x, y, limit)


def test_linked_lines_equal_brute_force(docs_of):
    rng = random.Random(2)
    bases = ["".join(rng.choice("abcdef ") for _ in range(rng.randrange(20, 45))) for _ in range(25)]
    lines = [changed(rng, rng.choice(bases), rng.randrange(5)) for _ in range(150)]
    lines = sorted({line for line in lines if len(line) >= ld.MIN_CHARS})
    parent = list(range(len(lines)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, x in enumerate(lines):
        for j in range(i):
            if ld.within_edits(x, lines[j]):
                parent[root(i)] = root(j)
    classes = {ld.line_key(line): root(i) for i, line in enumerate(lines)}
    found = {r.key: r.class_key for r in ld.linked_lines(docs_of(["\n".join(lines[:70]), "\n".join(lines[70:])])).collect()}
    sizes = [list(classes.values()).count(c) for c in classes.values()]
    assert set(found) == {k for k, n in zip(classes, sizes) if n > 1}
    assert len({(classes[k], c) for k, c in found.items()}) == len(set(found.values())) == len({classes[k] for k in found})


def test_first_line_stays(docs_of):
    line = "This line stands in many documents."
    docs = docs_of([f"{line}\nfirst\n", f"second\n{line}", f"{line}\n{line[:-1]}!\nshort\nshort", *ODD_TEXTS]).selectExpr("*", "'x' as key", "3 as n_lines")
    rows = {r.doc_id: r for r in ld.drop_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(3)] == [f"{line}\nfirst\n", "second", "short"]
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in range(4)] == [(3, 0), (2, 1), (4, 3), (0, 0)]
    assert [rows[i + 3].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert ld.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_rows_keep_their_lines(docs_of):
    line = "One line that is long enough to count."
    assert [r.text for r in ld.drop_repeated_lines(docs_of([(1, line), (1, line)])).collect()] == [line, line]


def test_short_lines_go_if_they_repeat_exactly(docs_of):
    docs = docs_of(["Les.\n\nfirst", "second\n \n\nLes.", "Let.\n \n\nles.\nLes."])
    rows = sorted(ld.drop_repeated_lines(docs).collect())
    assert [(r.text, r.n_dropped) for r in rows] == [("Les.\n\nfirst", 0), ("second\n \n", 1), ("Let.\n \n\nles.", 1)]
