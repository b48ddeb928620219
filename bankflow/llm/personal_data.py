"""Personal data in texts: patterns for known forms, and contexts learned from them for others.

E-mail addresses, IP addresses, payment card numbers and phone numbers are found by their
form. They seed a bootstrap: the word before a find is a lexical pattern, and patterns and
the values they precede form a graph that Spark scores in rounds. A pattern is as good as the share of its values
that are known to be of one kind; a value of unknown form is as good as the patterns that
lead to it. Values after patterns of high confidence are reported with that kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.session import materialize

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENT = 0.9
CARRIED = 0.5
MIN_VALUES = 5
CONTEXT_CHARS = 64

# Runs are taken whole, so a long run without a match is walked once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
# A word of digits, and further groups of digits behind it, each after one space.
_NUMBER = re.compile(r"[(+]*+[0-9][0-9()./+-]*+")
_MORE_GROUPS = re.compile(r"(?: [(]?[0-9][0-9()./-]*+(?=[\s,;:!?]|$))++")


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit test of payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of finds by form, by start, then in the order of ``KINDS``."""
    spans = []
    if "@" in text:
        spans += [(*m.span(), "email") for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        if "+" in text:
            spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def marked_words(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Words outside ``known`` spans with an ``@`` or at least four digits, without punctuation around them.

    Groups of digits with single spaces between them, as in ``555 123 4567``, are one word.
    """
    at, spans = 0, iter(known)
    span = next(spans, None)
    while found := _MARK.search(text, at):
        start = max(text.rfind(c, at, found.start()) for c in " \n\t") + 1 or at
        end = stop.start() if (stop := _SPACE.search(text, found.end())) else len(text)
        at = end
        while span and span[1] <= start:
            span = next(spans, None)
        if span and span[0] < end:
            at = max(end, span[1])
            continue
        if _NUMBER.fullmatch(text, start, end) and (more := _MORE_GROUPS.match(text, end)) and not (span and span[0] < more.end()):
            at = end = more.end()
        else:
            more = None
        while start < end and not text[start].isalnum() and not (more and text[start] == "("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        word = text[start:end]
        if "@" in word or sum(c.isdigit() for c in word) >= 4:
            yield start, end


def scan_texts(docs: DataFrame) -> DataFrame:
    """``row, doc_id, finds``: spans by form, and unknown marked words with an empty kind, each with its value and the word before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                known = known_spans(text)
                finds = known + [(start, end, "") for start, end in marked_words(text, known)]
                row = []
                for start, end, kind in finds:
                    before = text[max(0, start - CONTEXT_CHARS) : start].split()
                    row.append({"start": start, "end": end, "kind": kind, "value": text[start:end], "before": before[-1].lower() if before else ""})
                rows.append(row)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, finds_type)], names=["doc_id", "finds"])

    finds_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string()), ("before", pa.string())]))
    schema = "doc_id long, finds array<struct<start: long, end: long, kind: string, value: string, before: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


def learned_patterns(finds: DataFrame) -> DataFrame:
    """``before, kind``: contexts that lead to one kind with high confidence, from rows ``before, value, kind``.

    Scores go back and forth ``ROUNDS`` times. A pattern needs ``MIN_VALUES`` different values.
    """
    edges, _ = materialize(finds.groupBy("before", "value").agg(F.max("kind").alias("kind")), "contexts")
    sizes = edges.groupBy("before").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= MIN_VALUES)
    seeds = edges.where("kind <> ''").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = edges.where("kind = ''").select("before", "value")
    scores = seeds
    for turn in range(ROUNDS):
        patterns = edges.select("before", "value").join(scores, "value").groupBy("before", "kind").agg(F.sum("score").alias("score"))
        patterns = patterns.join(sizes, "before").select("before", "kind", (F.col("score") / (F.col("values") + 0.1)).alias("score")).where(F.col("score") >= CARRIED)
        patterns, _ = materialize(patterns, "patterns")
        if turn < ROUNDS - 1:
            doubt = F.exp(F.sum(F.log(1 - F.col("score"))))
            scores = seeds.unionByName(unknown.join(patterns, "before").groupBy("value", "kind").agg((1 - doubt).alias("score")))
    return patterns.where(F.col("score") >= CONFIDENT).groupBy("before").agg(F.max_by("kind", "score").alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, known, learned``: arrays of ``start, end, kind`` (code points, end exclusive) for every row.

    ``known`` holds finds by form, which stay as they are; ``learned`` those by context, which never
    overlap them. NULL and empty texts have none. Repeated rows are answered each.
    """
    rows, _ = materialize(scan_texts(docs), "finds")
    finds = rows.select("row", F.explode("finds").alias("f")).select("row", "f.*")
    patterns = learned_patterns(finds.select("before", "value", "kind"))
    new = finds.where("kind = ''").drop("kind").join(patterns, "before").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("learned"))
    known = F.transform(F.filter("finds", lambda f: f["kind"] != ""), lambda f: F.struct(f["start"], f["end"], f["kind"]))
    none = F.array().cast("array<struct<start: long, end: long, kind: string>>")
    return rows.join(new, "row", "left").select("doc_id", known.alias("known"), F.coalesce("learned", none).alias("learned"))


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: finds by form for each kind, the SHA-256 of their spans, and all spans as ``kind:start:end``."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    ranked = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    found = personal_data(docs)
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    every = F.sort_array(F.transform(F.concat("known", "learned"), ranked))
    return found.select("doc_id", *counts, F.sha2(written(F.col("known")).cast("binary"), 256).alias("base_sha256"), written(every).alias("spans"))
