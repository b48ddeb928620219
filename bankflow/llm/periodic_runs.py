"""Periodic runs of words: stretches that repeat themselves three times or more.

A run is a longest stretch of words in which words ``period`` apart are equal, for the smallest such
period. For each period, places one period apart are compared on a grid as wide as the period: a run covers at
least one place of its grid with all that follows up to the next, so a match of ``PROBE`` words there finds it. How far a match extends to both
sides tells the whole run.

Extensions are looked up, not walked. Suffixes are sorted only where they start at places of a difference cover, a set of
remainders in which every distance between two places occurs. Any two places therefore reach sorted suffixes after the same few words; these are
compared, and the smallest common length between both suffixes in sorted order, from a sparse table, gives the rest.

The documents of a batch are handled as one sequence with a separator behind each, so that short ones cost no more
than their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow.llm.words import mix, ngram_hashes, text_slices

MIN_WORDS = 24
MIN_PERIODS = 3
PROBE = MIN_WORDS // MIN_PERIODS
#: Every distance modulo CYCLE is the difference of two remainders of the cover.
CYCLE, COVER = 13, (0, 1, 3, 9)
QUERIES = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


class CommonExtensions:
    """For a sequence of words, how many words from two places on are equal. The last word must occur nowhere else."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.concatenate((words, np.full(CYCLE, -1)))
        # Sampled places by remainder, so that the next of a remainder stands CYCLE words on.
        by_remainder = [np.arange(r, n, CYCLE) for r in COVER]
        places = np.concatenate(by_remainder)
        self.rank = np.full(n + CYCLE, -1)
        blocks = np.zeros(len(places), np.uint64)
        for k in range(CYCLE):
            blocks = mix(blocks + self.words[places + k].astype(np.uint64))
        names = np.unique(blocks, return_inverse=True)[1]
        left = np.concatenate([np.arange(len(part), 0, -1) for part in by_remainder])
        levels, step = [names], 1
        while len(places) and names.max() + 1 < len(places):
            after = np.where(left > step, names[np.minimum(np.arange(len(names)) + step, len(names) - 1)] + 1, 0)
            names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
            levels.append(names)
            step *= 2
        order = np.argsort(names)
        self.rank[places] = names
        # Common whole blocks of neighbours in sorted order, by the names of ever shorter runs of blocks.
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][a] == levels[k][b]
            common += same << k
            a, b = a + (same << k), b + (same << k)
        self.smallest = [common]
        while 2 << (len(self.smallest) - 1) <= len(common):
            half = 1 << (len(self.smallest) - 1)
            self.smallest.append(np.minimum(self.smallest[-1][:-half], self.smallest[-1][half:]))
        self.to_cover = np.array([[min(k for k in range(CYCLE) if (i + k) % CYCLE in COVER and (j + k) % CYCLE in COVER) for j in range(CYCLE)] for i in range(CYCLE)])

    def _walk(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from both places on, up to ``most``, which is below ``CYCLE``."""
        length, going = np.zeros(len(a), np.int64), most > 0
        for k in range(CYCLE - 1):
            going &= (k < most) & (self.words[np.minimum(a + k, len(self.words) - 1)] == self.words[np.minimum(b + k, len(self.words) - 1)])
            length += going
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` on, with ``a < b``."""
        few = self.to_cover[a % CYCLE, b % CYCLE]
        length = self._walk(a, b, few)
        reached = np.flatnonzero((length == few) & (b + few < len(self.rank) - CYCLE))
        x, y = a[reached] + few[reached], b[reached] + few[reached]
        low, high = np.minimum(self.rank[x], self.rank[y]), np.maximum(self.rank[x], self.rank[y])
        blocks = np.zeros(len(reached), np.int64)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.smallest[k]
            blocks[here] = np.minimum(table[low[here]], table[high[here] - (1 << k)])
        whole = blocks * CYCLE
        length[reached] += whole + self._walk(x + whole, y + whole, np.full(len(reached), CYCLE - 1))
        return length


def _probes(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places, periods)`` of grid places at which ``PROBE`` words equal those one period on, in lots of about ``QUERIES``."""
    hashes = ngram_hashes(words.astype(np.uint64), PROBE)
    size = len(hashes)
    places, periods, held = [], [], 0
    for period in range(1, min(longest // MIN_PERIODS, size - 1) + 1):
        grid = max(period, PROBE)
        at = np.flatnonzero(hashes[: size - period : grid] == hashes[period::grid]) * grid
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
            held += len(at)
            if held >= QUERIES:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period, in a sequence whose last word occurs nowhere else.

    ``words`` are small whole numbers. No run is looked for with a period above a third of ``longest``.
    """
    found, forward, backward = [np.zeros((0, 3), np.int64)], None, None
    for places, periods in _probes(words, longest):
        if forward is None:
            forward = CommonExtensions(words)
            backward = CommonExtensions(np.concatenate((words[-2::-1], [words.max() + 1])))
        end = places + forward(places, places + periods) + periods
        mirrored = len(words) - 1 - places - periods
        start = places - backward(mirrored, mirrored + periods)
        long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * periods)
        found.append(np.unique(np.stack([start, end - start, periods], axis=1)[long], axis=0))
    # A run is found with multiples of its period too; the smallest comes first.
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def _texts_with_runs(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Each text without its repeats, and its runs."""
    lists = [value.as_buffer().to_pybytes().split() if value.is_valid else [] for value in texts]
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in lists])
    ends = np.cumsum(sizes + 1) - 1
    flat = np.empty(ends[-1] + 1, np.int64)
    inside = np.ones(len(flat), bool)
    inside[ends] = False
    flat[inside] = [numbers.setdefault(word, len(numbers)) for words in lists for word in words]
    flat[ends] = len(numbers) + np.arange(len(ends))
    runs = find_runs(flat, int(sizes.max()))
    owner = np.searchsorted(ends, runs[:, 0])
    bounds = np.searchsorted(owner, np.arange(len(lists) + 1))
    for i, words in enumerate(lists):
        own = runs[bounds[i] : bounds[i + 1]] - [ends[i] - len(words), 0, 0]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield b" ".join(words).decode(), own


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the ``runs`` of each whole text (word number from 0, words, period), and the text ``collapsed`` to one period of each.

    Words are what ASCII white space separates, and stand one space apart in the collapsed text. Runs are in order of start, then period; they
    can overlap, and a word goes if any run has it behind its first period. NULL texts and texts without words have no runs and collapse to an
    empty text. The new columns replace others of their names; rows stay where they are.
    """
    kept = docs.drop(runs, collapsed)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    schema = T.StructType([*kept.schema.fields, T.StructField(runs, T._parse_datatype_string(RUNS)), T.StructField(collapsed, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                texts, found = zip(*_texts_with_runs(part.column(text)))
                bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                fields = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], fields=list(run_type.value_type))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(bounds, fields), pa.array(texts, pa.string())], names=[*part.schema.names, runs, collapsed])

    return kept.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most repeats, and digests of all runs and of the collapsed text.

    Of equal repeats, the run that starts first counts, then the one with the smaller period. Documents without runs have NULLs there.
    """
    found = collapse_runs(docs.select("doc_id", "text")).drop("text")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
