import random
import re

from bankflow.llm import personal_data as pd
from tests.llm.conftest import ODD_TEXTS

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The patterns as they stand, without guards against long runs."""
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and pd.luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            spans.append((*m.span(), kind))
    return sorted(spans, key=lambda s: (s[0], pd.KINDS.index(s[2])))


def test_finds_by_form_equal_the_plain_patterns(sample_docs):
    rng = random.Random(7)
    parts = ["a", "_", "@", ".", "b.c", "-", " ", "+", "1", "25", "300", "(", ")", "4111111111111111", "é", "\n", "%", "00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(20000)]
    for text in texts + [r.text for r in sample_docs.collect()]:
        assert pd.known_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000, "+1" + "(" * 300_000, "@" * 100_000, "1 x " * 50_000):
        known = pd.known_spans(text)
        list(pd.marked_words(text, known))


def test_luhn():
    assert pd.luhn("4111111111111111") and not pd.luhn("4111111111111112")


def test_contexts_find_values_of_other_forms(docs_of):
    # Invented addresses and account names, for this test only.
    texts = [f"write to mail: user{i}@example.com now, order {i}{i}77 came" for i in range(40)] + ["write to mail: user77(at)example-1234 now, order 123456 came"]
    rows = {r.doc_id: r for r in pd.personal_data(docs_of(texts + ODD_TEXTS)).collect()}
    assert [(s.kind, texts[40][s.start : s.end]) for s in rows[40].learned] == [("email", "user77(at)example-1234")]
    assert not rows[3].learned and [s.kind for s in rows[3].known] == ["email"]
    assert all(not rows[41 + i].known and not rows[41 + i].learned for i in range(len(ODD_TEXTS)))


def test_contexts_find_numbers_written_with_spaces(docs_of):
    # Invented phone numbers, for this test only.
    seeds = [f"you can ring +1 555 010 {1000 + i} or order {i} 20 {i} now" for i in range(40)]
    spaced = ["ring 555 010 4567, or write", "ring (555) 010-45 67", "ring 555  010", "order 555 010 4567"]
    rows = {r.doc_id: r for r in pd.personal_data(docs_of(seeds + spaced + seeds[:1])).collect()}
    assert [[spaced[i][s.start : s.end] for s in rows[40 + i].learned] for i in range(4)] == [["555 010 4567"], ["(555) 010-45 67"], [], []]
    assert all(len(rows[i].known) == 1 and not rows[i].learned for i in (*range(40), 44))


def test_number_groups_stop_before_known_spans():
    text = "id 12 34 56 4111111111111111 and 1234 5678x"
    words = [text[a:b] for a, b in pd.marked_words(text, [(12, 28, "card")])]
    assert words == ["1234", "5678x"]


def test_report_and_empty_tables(docs_of):
    docs = docs_of(["ip 10.0.0.1 and +1 (555) 555-0100", None]).selectExpr("*", "1 as finds")
    row = next(r for r in pd.span_report(docs).collect() if r.doc_id == 0)
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.spans) == (0, 1, 0, 1, "ip:3:11,phone:16:33")
    assert pd.span_report(docs.limit(0)).count() == 0
