"""Scoring texts by an n-gram language model held in a log-frequency Bloom filter.

Single words and word pairs are counted over all training texts. Counts are quantised on a
log scale, and the filter holds each n-gram once per level up to its count's; a reader probes
level after level until one is missing, which gives the count within a factor of
``LEVEL_FACTOR``.

Every n-gram that occurs ``LEAST_COUNT`` times enters the filter, however large the corpus is. Words below
that share the probability that is left to them. The filter grows with the corpus, so it is cut into hash ranges that
lie in the shared folder, and no task holds all of it. Texts are dealt into slices; each slice sends its distinct n-grams to
the ranges they belong to, and gets back their levels. Within a range 32 bits tell n-grams apart: ranges hold about ``PART_NGRAMS``
each at any size, so far fewer n-grams are mistaken for others than by the filter itself.

Probability of a word after another: ``PAIR_WEIGHT`` of it from the pair's count, the rest from the word's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.llm.words import mix, text_slices, word_hashes
from bankflow.session import materialize, remove_own_folder

LEAST_COUNT = 2
KNOWN_WORDS = 1 << 22
LEVEL_FACTOR = 1.5
PAIR_WEIGHT = 0.1
BITS_PER_ENTRY = 12
PROBES = 5
MIN_PARTS = 64
PART_NGRAMS = 1 << 19
PART_SLICES = 8
FLUSH_NGRAMS = 2_000_000
END = np.uint64(0x5851F42D4C957F2D)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(tokens, pairs, bounds)``: every text's word hashes and an end token, and each token with the one before it.

    The first word of a text follows an end.
    """
    words, bounds = word_hashes(texts)
    tokens = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.concatenate(([END], tokens[:-1]))
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + mix(tokens ^ np.uint64(0xA5A5A5A5))), bounds


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``words, ngram, n`` (1 or 2 words, hash, count): all words and the pairs that occur twice or more.

    Tasks sum what they read and pass it on packed by hash range, so a frequent n-gram is one
    entry per task.
    """
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions())
    width = np.uint64((1 << 64) // parts + 1)

    def packed(words: int, keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        key, count = _summed(np.concatenate(keys), np.concatenate(counts))
        cuts = np.searchsorted(key, np.arange(1, parts, dtype=np.uint64) * width)
        rows = list(zip([0, *cuts], [*cuts, len(key)]))
        return pa.RecordBatch.from_pydict({
            "part": pa.array(range(parts), pa.int32()), "words": pa.array([words] * parts, pa.int32()),
            "ngrams": pa.array([key[a:b].tobytes() for a, b in rows], pa.binary()), "counts": pa.array([count[a:b].astype(np.int64).tobytes() for a, b in rows], pa.binary()),
        })

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {1: ([], []), 2: ([], [])}
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, pairs, _ = token_hashes(part.column("text"))
                for words, found in ((1, tokens), (2, pairs)):
                    key, count = np.unique(found, return_counts=True)
                    held[words][0].append(key)
                    held[words][1].append(count)
                    if sum(map(len, held[words][0])) > FLUSH_NGRAMS:
                        yield packed(words, *held[words])
                        held[words] = ([], [])
        for words, (keys, counts) in held.items():
            if keys:
                yield packed(words, keys, counts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {1: ([], []), 2: ([], [])}
        for batch in batches:
            for words, keys, counts in zip(batch.column("words").to_pylist(), batch.column("ngrams"), batch.column("counts")):
                held[words][0].append(np.frombuffer(keys.as_buffer(), np.uint64).copy())
                held[words][1].append(np.frombuffer(counts.as_buffer(), np.int64).astype(np.int32))
        for words, (keys, counts) in held.items():
            if keys and sum(map(len, keys)):
                key, count = _summed(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
                kept = count >= words
                yield pa.RecordBatch.from_arrays([pa.array(np.full(kept.sum(), words, np.int32)), pa.array(key[kept].view(np.int64)), pa.array(count[kept])], names=["words", "ngram", "n"])

    blocks = texts.mapInArrow(gather, "part int, words int, ngrams binary, counts binary")
    return blocks.repartitionById(parts, "part").mapInArrow(add_up, "words int, ngram long, n long")


def _bits(ngrams: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits of an n-gram's level in a part of ``size`` bits."""
    first = mix(ngrams + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = (first >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield (first + np.uint64(probe) * step) % np.uint64(size)


def short_names(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """The part that each n-gram belongs to, in the upper half, and the 32 bits that tell it from others there."""
    return ngrams >> np.uint64(32 - bits)


def levels_in(part: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The level of each n-gram, named by 32 bits, in its part of the filter; 0 if it isn't there."""
    ngrams = names.astype(np.uint32).astype(np.uint64)
    found, at = np.zeros(len(ngrams), np.uint8), np.arange(len(ngrams))
    level = 0
    while len(at):
        level += 1
        held = np.ones(len(at), bool)
        for bit in _bits(ngrams[at], level, len(part) * 8):
            held &= (part[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        at = at[held]
        found[at] = level
    return found


def _level(n: Column) -> Column:
    return (F.floor(F.log(n / LEAST_COUNT) / float(np.log(LEVEL_FACTOR)) + 1e-9) + 1).cast("int")


def part_bits(ngrams: int, slices: int) -> int:
    """How many leading bits of a hash name its part, so that neither a part nor what is looked up in it grows with the corpus."""
    return max(MIN_PARTS - 1, ngrams // PART_NGRAMS, slices // PART_SLICES).bit_length()


def build_filter(ngrams: DataFrame, bits: int) -> DataFrame:
    """``part, filter``: the filter of all rows ``ngram, n`` with a count of ``LEAST_COUNT`` or more, by the first ``bits`` bits of the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            part = np.asarray(batch.column("part"))
            for p in np.unique(part):
                rows = part == p
                held.setdefault(int(p), []).append((np.asarray(batch.column("ngram"))[rows].view(np.uint64), np.asarray(batch.column("level"))[rows]))
        for p, found in held.items():
            ngram, level = (np.concatenate(x) for x in zip(*found))
            ngram = short_names(ngram, bits).astype(np.uint32).astype(np.uint64)
            size = int(level.sum()) * BITS_PER_ENTRY // 8 + 8
            marks = np.zeros(size * 8, bool)
            for at in range(1, int(level.max()) + 1):
                for bit in _bits(ngram[level >= at], at, size * 8):
                    marks[bit.astype(np.int64)] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), "filter": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())})

    part = F.shiftrightunsigned("ngram", 64 - bits).cast("int")
    rows = ngrams.where(F.col("n") >= LEAST_COUNT).select(part.alias("part"), "ngram", _level(F.col("n")).alias("level"))
    return rows.repartitionById(1 << bits, "part").mapInArrow(run, "part int, filter binary")


def slice_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slice``, shared by neighbours with a few megabytes of text, and a number per ``row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.append_column("slice", pa.array(np.full(part.num_rows, part.column("row")[0].as_py())))

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(run, numbered.withColumn("slice", F.col("row")).schema)


def slice_levels(sliced: DataFrame, filters: DataFrame, bits: int) -> DataFrame:
    """``slice, first, part, levels``: levels of the distinct n-grams of each slice of texts, in the order of their short names.

    A slice that is read in pieces has an answer for each; ``first`` is the piece's first row.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = np.asarray(batch.column("slice"))
            cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(slices)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    tokens, pairs, _ = token_hashes(batch.column("text").slice(a, b - a))
                    asked = np.unique(short_names(np.concatenate((tokens, pairs)), bits))
                    parts, starts = np.unique(asked >> np.uint64(32), return_index=True)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(parts.astype(np.int32)), pa.array(np.full(len(parts), slices[a])), pa.array([batch.column("row")[a].as_py()] * len(parts), pa.int64()),
                        pa.array([x.tobytes() for x in np.split(asked.astype(np.uint32), starts[1:])], pa.binary()),
                    ], names=["part", "slice", "first", "names"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        part = np.frombuffer(held.column("filter")[0].as_buffer(), np.uint8) if held.num_rows else np.zeros(1, np.uint8)
        levels = [levels_in(part, np.frombuffer(names.as_buffer(), np.uint32)).tobytes() for names in asked.column("names")]
        return asked.select(["slice", "first", "part"]).append_column("levels", pa.array(levels, pa.binary()))

    asked = sliced.select("slice", "row", "text").mapInArrow(ask, "part int, slice long, first long, names binary")
    return asked.groupBy("part").cogroup(filters.groupBy("part")).applyInArrow(answer, "slice long, first long, part int, levels binary")


def _written(df: DataFrame, prefix: str) -> tuple[DataFrame, str]:
    """``materialize``, with the shuffle files deleted at once: what is written isn't computed again."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, None)
    conf.set(key, "true")
    try:
        return materialize(df, prefix)
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key in sorted ``keys``; 0 if it isn't there."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows of ``docs`` where ``training`` is true, and score every row.

    Returns ``doc_id, in_training, n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` is
    the log10 probability by single words with 0.1 added to each count, exactly; ``score`` is
    the model's. Every text ends in an end token, so an empty or NULL text has one token. A NULL in
    ``training`` counts as true. Without any training row every word is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(True)).alias("in_training"))
    counts, _ = _written(count_ngrams(rows.where("in_training").select("text")), "ngrams")
    sliced, slices_path = _written(slice_texts(rows), "slices")
    words = counts.where("words = 1").select("ngram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    level_count = F.lit(float(LEAST_COUNT)) * F.pow(F.lit(LEVEL_FACTOR), _level(F.col("n")) - 1)
    kept, kept_tokens, level_tokens = words.where(F.col("n") >= LEAST_COUNT).agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(level_count), F.lit(1.0))).first()
    bits = part_bits(counts.count(), sliced.select("slice").distinct().count())
    filters, filter_path = _written(build_filter(counts, bits), "filter")
    listed_from = max(1, -(-total // KNOWN_WORDS))
    listed = words.where(F.col("n") >= listed_from).toArrow()
    order = np.argsort(np.asarray(listed["ngram"]))
    shared = docs.sparkSession.sparkContext.broadcast((np.asarray(listed["ngram"])[order], np.asarray(listed["n"])[order]))
    per_level = kept_tokens / max(level_tokens, 1.0) / (total + 1)
    rest = (total - kept_tokens + 1) / (distinct - kept + 1) / (total + 1)
    base = float(np.log10(total + 0.1 * (distinct + 1)))

    level_counts = np.concatenate(([0.0], LEAST_COUNT * LEVEL_FACTOR ** np.arange(255.0)))

    def score(texts: pa.Table, levels: np.ndarray) -> pa.Table:
        known, n_known = shared.value
        tokens, pairs, bounds = token_hashes(pa.concat_arrays(texts.column("text").chunks))
        _, at = np.unique(short_names(np.concatenate((tokens, pairs)), bits), return_inverse=True)
        coarse, paired = np.split(level_counts[levels][at], 2)
        single = np.where(coarse > 0, coarse * per_level, rest)
        # Every text ends in an end token, which also stands before the first text.
        context = np.roll(coarse, 1) * LEVEL_FACTOR
        together = np.minimum(paired / np.maximum(context, 1.0), 1.0)
        score = np.log10((1 - PAIR_WEIGHT) * single + PAIR_WEIGHT * np.where(context > 0, together, single))
        token, at = np.unique(tokens, return_inverse=True)
        exact = _looked_up(known, n_known, token.view(np.int64))[at]
        plain = np.where(exact > 0, np.log10(exact + 0.1), 0.0)
        starts, open_ = bounds[:-1], exact == 0
        unlisted = np.concatenate(([0], np.cumsum(open_)))[bounds].astype(np.int32)
        return pa.table([
            texts.column("row"), texts.column("doc_id"), texts.column("in_training"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(exact > 0, starts, dtype=np.int64)),
            pa.array(np.add.reduceat(plain, starts)), pa.array(np.add.reduceat(score, starts)), pa.ListArray.from_arrays(pa.array(unlisted), pa.array(tokens[open_].view(np.int64))),
        ], names=["row", "doc_id", "in_training", "n_tokens", "n_listed", "plain", "score", "unlisted"])

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts, answers = texts.sort_by("row"), answers.sort_by([("first", "ascending"), ("part", "ascending")])
        firsts, starts = np.unique(np.asarray(answers.column("first")), return_index=True)
        cuts = [*np.searchsorted(np.asarray(texts.column("row")), firsts), texts.num_rows]
        packed = answers.column("levels").to_pylist()
        return pa.concat_tables(
            score(texts.slice(a, b - a), np.frombuffer(b"".join(packed[i:j]), np.uint8)) for a, b, i, j in zip(cuts, cuts[1:], starts, [*starts[1:], len(packed)])
        )

    levels = slice_levels(sliced, filters, bits)
    scored = sliced.groupBy("slice").cogroup(levels.groupBy("slice")).applyInArrow(run, "row long, doc_id long, in_training boolean, n_tokens long, n_listed long, plain double, score double, unlisted array<long>")
    scored, _ = _written(scored, "scores")
    for path in (slices_path, filter_path):
        remove_own_folder(docs.sparkSession, path)
    rare = scored.select("row", F.explode("unlisted").alias("ngram")).groupBy("row", "ngram").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(words.where(F.col("n") < listed_from), "ngram", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare")
    )
    return scored.join(rare, "row", "left").select(
        "doc_id", "in_training", "n_tokens", (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") + F.coalesce("rare", F.lit(0.0)) - F.col("n_tokens") * base).alias("base_score"), "score",
    )
