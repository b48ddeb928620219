"""Hashes of words and word shingles, computed for whole Arrow batches of texts.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; ASCII capitals count as
small letters. Each word gets a 64-bit polynomial hash over a random value per byte, taken
from running sums, so the cost is a few array operations per byte and no Python object is
made per word. Long texts are handled in blocks of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
_PRIME = 0x9E3779B97F4A7C15

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd constant modulo 2**64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        tables = []
        for base in (_PRIME, pow(_PRIME, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that ranges and remainders of them are even."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, or one longer text."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. NULL has none."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + BLOCK_BYTES, BLOCK_BYTES))
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            low, high = starts[a], ends[b - 1]
            power, inverse = _power_tables(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[data[low:high]] * power[: high - low], out=sums[1:])
            s = starts[a:b] - low
            out[a:b] = (sums[ends[a:b] - low] - sums[s]) * inverse[s]
    return mix(out), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; runs across texts are the caller's to leave out."""
    out = np.full(max(len(words) - n + 1, 0), n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_PRIME) + words[k : len(words) - n + 1 + k])
    return out


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    runs = ngram_hashes(words, size)
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield ngram_hashes(words[a:b], b - a)
        else:
            yield np.zeros(0, np.uint64)
