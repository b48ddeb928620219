import hashlib
import random
from fractions import Fraction

from bankflow.llm import periodic_runs
from tests.llm.conftest import ODD_TEXTS


def brute_force_runs(words):
    """All runs by walking every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    """Random words over small alphabets with periodic stretches set into them."""
    rng = random.Random(3)
    texts = []
    for k in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice((2, 3, 8))]) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("abc") + rng.choice("xy") for _ in range(rng.choice((1, 2, 5, 9, 40)))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 5)[: rng.randrange(5 * len(unit) + 1)] if k % 2 else unit * rng.randrange(40)
        texts.append(rng.choice((" ", "\n", " \t ")).join(words))
    return texts


def test_runs_equal_brute_force(docs_of):
    docs = docs_of(ODD_TEXTS + ["same " * 3000, "a b " * 12, "a b " * 11 + "a", "a " * 23] + made_up_texts())
    rows = periodic_runs.collapse_runs(docs.selectExpr("*", "1 as runs")).collect()
    assert len(rows) == docs.count() and sum(len(r.runs) for r in rows) > 60
    for row in rows:
        words = (row.text or "").encode().split()
        runs = brute_force_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_report(docs_of):
    texts = ["x " * 30 + "y z " * 15, "a b c " * 10 + "d e f " * 10, "no run", None]
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        runs = brute_force_runs((text or "").split())
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (rows[i].n_runs, rows[i].start, rows[i].length, rows[i].period) == (len(runs), *best)
        assert rows[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert rows[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    assert rows[2].collapsed_sha256 == hashlib.sha256(b"no run").hexdigest()
    assert periodic_runs.run_report(docs_of(["x"]).limit(0)).count() == 0
