"""Removing lines that repeat across documents, also with up to two edits, by a segment-partition join.

Equal lines of any length are found by key; those of ``MIN_CHARS`` characters or more are also compared by edits.

For that, a line is split into one segment more than edits are allowed, so a line within the limit
keeps a segment whole. Every distinct line lists its segments under its length, and
probes those lists with the substrings that could match: for each length in reach, only the
few positions that as many edits can shift a segment to. Lines that meet under a key are compared by how
often letters occur, which rules out most, and the rest by a bit-parallel edit distance within a band.

Lines linked this way, directly or through others, form a class; its first line in the order of
document id and line number stays, all others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.words import mix, text_slices
from bankflow.operators.graph import connected_members
from bankflow.session import materialize

MAX_EDITS = 2
MIN_CHARS = 20
SLICE_BYTES = 1 << 20
PAIRS_AT_ONCE = 4_000_000
BLANKS = " \t\v\f\r"
_STEP = 0x9E3779B97F4A7C15


def line_key(line: str) -> int:
    """Signed 64-bit hash of a line."""
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def within_edits(x: str, y: str, limit: int = MAX_EDITS) -> bool:
    """Whether ``limit`` insertions, deletions and replacements of characters turn ``x`` into ``y``.

    Common ends are cut first. Bit i of ``reach[e]`` says that the first i characters of ``x`` and what
    has been read of ``y`` are within e edits; bits further than ``limit`` from the diagonal are dropped.
    """
    if abs(len(x) - len(y)) > limit:
        return False
    start, shorter = 0, min(len(x), len(y))
    while start < shorter and x[start] == y[start]:
        start += 1
    end = 0
    while end < shorter - start and x[-1 - end] == y[-1 - end]:
        end += 1
    x, y = x[start : len(x) - end], y[start : len(y) - end]
    places: dict[str, int] = {}
    for i, c in enumerate(x):
        places[c] = places.get(c, 0) | 1 << i
    reach = [(2 << e) - 1 for e in range(limit + 1)]
    for j, c in enumerate(y, 1):
        band = ((1 << 2 * limit + 1) - 1) << j >> limit
        before, above = 0, 0
        for e, bits in enumerate(reach):
            now = (bits & places.get(c, 0)) << 1 | before | before << 1 | above << 1
            before, above = bits, now & band
            reach[e] = above
        if not above:
            return False
    return bool(reach[limit] >> len(x) & 1)


def _segments(lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, bool]]:
    """For lines of the given lengths, every key to write: ``(part, target length less, starts, sizes, which lines, listed)``."""
    parts = MAX_EDITS + 1
    for shorter in range(MAX_EDITS + 1):
        target = lengths - shorter
        for part in range(parts):
            start, size = target * part // parts, target * (part + 1) // parts - target * part // parts
            low = max(-part, shorter - (MAX_EDITS - part))
            high = min(part, shorter + (MAX_EDITS - part))
            for shift in range(low, high + 1):
                yield part, shorter, start + shift, size, target >= MIN_CHARS, shorter == 0 and shift == 0


def line_entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, lines, letters)`` of every long enough distinct line of the texts.

    The lowest bit of a key tells a listed segment (1) from a probe (0). ``letters`` holds how often the characters of
    each of 32 kinds occur, modulo 4.
    """
    lines = list({line for text in texts.to_pylist() if text for line in text.split("\n") if len(line) >= MIN_CHARS})
    if not lines:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(line) for line in lines])
    starts = np.cumsum(lengths) - lengths
    names = np.array([line_key(line) for line in lines], np.int64)
    counts = np.bincount(np.repeat(np.arange(len(lines)) * 32, lengths) + codes % 32, minlength=32 * len(lines)).reshape(-1, 32)
    letters = ((counts % 4).astype(np.uint64) << (2 * np.arange(32, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)
    power = np.full(len(codes) + 1, _STEP, np.uint64)
    power[0] = 1
    inverse = np.full(len(codes) + 1, pow(_STEP, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * power[:-1])))
    keys, owners, marks = [], [], []
    for part, shorter, start, size, fits, listed in _segments(lengths):
        at = (starts + start)[fits]
        body = (sums[at + size[fits]] - sums[at]) * inverse[at]
        key = mix(body + mix(((lengths - shorter)[fits] * 8 + part).astype(np.uint64)))
        keys.append(key & ~np.uint64(1) | np.uint64(listed))
        owners.append(names[fits])
        marks.append(letters[fits])
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(marks)


def _alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether letter counts differ in no more kinds than the allowed edits can change."""
    differ = x ^ y
    return np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)) <= 2 * MAX_EDITS


def _meetings(keys: np.ndarray, lines: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of lines that meet under a key, one of them listed there, with letter counts alike."""
    order = np.lexsort((lines, ~keys & np.uint64(1), keys >> np.uint64(1)))
    keys, lines, letters = keys[order], lines[order], letters[order]
    fresh = np.concatenate(([True], (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])))
    keys, lines, letters = keys[fresh], lines[fresh], letters[fresh]
    group = keys >> np.uint64(1)
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(group)])))
    listed = np.add.reduceat((keys & np.uint64(1)).astype(np.int64), starts)
    use = (sizes > 1) & (listed > 0)
    starts, sizes, listed = starts[use], sizes[use], listed[use]
    # Entry i of a group is paired with the entries after it if it is a listed one; those come first.
    first = np.repeat(starts, listed) + np.arange(listed.sum()) - np.repeat(np.cumsum(listed) - listed, listed)
    partners = np.repeat(starts + sizes, listed) - first - 1
    done = np.cumsum(partners)
    a = 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(done, (done[a - 1] if a else 0) + PAIRS_AT_ONCE)))
        n = partners[a:b]
        left = np.repeat(first[a:b], n)
        right = left + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        good = _alike(letters[left], letters[right]) & (lines[left] != lines[right])
        yield lines[left[good]], lines[right[good]]
        a = b


def candidate_pairs(docs: DataFrame) -> DataFrame:
    """``a, b``: keys of distinct lines that share a segment and have letter counts alike."""
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    width = np.uint64((1 << 64) // parts + 1)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                columns = line_entries(part.column("text"))
                place = (columns[0] // width).astype(np.int64)
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(parts + 1))
                columns = [x[order] for x in columns]
                rows = [(p, *(x[a:b].tobytes() for x in columns)) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], schema=packed)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            for to, name, kind in zip(held, ("keys", "lines", "letters"), (np.uint64, np.int64, np.uint64)):
                to += [np.frombuffer(x.as_buffer(), kind).copy() for x in batch.column(name)]
        if held[0]:
            for a, b in _meetings(*map(np.concatenate, held)):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    packed = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("lines", pa.binary()), ("letters", pa.binary())])
    blocks = docs.select("text").mapInArrow(entries, "part long, keys binary, lines binary, letters binary")
    return blocks.repartitionById(parts, F.col("part").cast("int")).mapInArrow(meet, "a long, b long").distinct()


def document_lines(docs: DataFrame, with_text: bool) -> DataFrame:
    """``key, doc_id, at`` of every line that has a word or ``MIN_CHARS`` characters; with ``line``, only of those long enough for edits."""

    def counts(line: str) -> bool:
        return len(line) >= MIN_CHARS or (not with_text and bool(line.strip(BLANKS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [(line_key(line), doc, at, line) for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()) for at, line in enumerate((text or "").split("\n")) if counts(line)]
                if found:
                    keys, ids, places, lines = zip(*found)
                    columns = [pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int32())] + ([pa.array(lines)] if with_text else [])
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "at", "line"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "key long, doc_id long, at int" + ", line string" * with_text)


def linked_lines(docs: DataFrame) -> DataFrame:
    """``key, class_key`` for lines within the allowed edits of another distinct line."""
    pairs, _ = materialize(candidate_pairs(docs), "line_pairs")
    wanted = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    lines, _ = materialize(document_lines(docs, True).select("key", "line").join(wanted, "key", "left_semi").dropDuplicates(["key"]), "lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    texts = pairs.join(lines.toDF("a", "x"), "a").join(lines.toDF("b", "y"), "b")
    near = texts.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")
    ends = near.select(F.explode(F.array("a", "b")).alias("member_id"), F.col("a").alias("key"))
    return connected_members(ends).select(F.col("member_id").alias("key"), F.col("group_id").alias("class_key"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, at, key`` of every line that isn't the first of its class."""
    places, _ = materialize(document_lines(docs, False), "places")
    named = places.join(linked_lines(docs), "key", "left").withColumn("class_key", F.coalesce("class_key", "key"))
    first = named.groupBy("class_key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(first, "class_key").where("not (doc_id <=> first.doc_id and at = first.at)").select("doc_id", "at", "key")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``, which replace columns of those names.

    Lines under ``MIN_CHARS`` characters go only if they repeat exactly, and stay if they are blank. NULL texts stay NULL and have no lines. Rows that
    repeat id and text count as one document, so their lines don't repeat each other.
    """
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("at", "key")).alias("_gone"))
    kept = docs.drop("n_lines", "n_dropped")
    joined = kept.join(gone, kept["doc_id"].eqNullSafe(F.col("_id")), "left").drop("_id")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist()):
                lines = text.split("\n") if text is not None else []
                out = {g["at"] for g in gone or () if g["at"] < len(lines) and line_key(lines[g["at"]]) == g["key"]}
                texts.append("\n".join(line for at, line in enumerate(lines) if at not in out) if text is not None else None)
                totals.append(len(lines))
                dropped.append(len(out))
            rest = batch.drop_columns(["_gone"])
            rest = rest.set_column(rest.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], names=[*rest.schema.names, "n_lines", "n_dropped"])

    return joined.mapInArrow(run, schema)
