"""Byte-level BPE: texts to token ids and back.

A text is cut by the tokenizer's split pattern, and each piece is merged on its own: the
adjacent pair whose joined bytes have the lowest rank is merged first, the leftmost of
equals first. The next pair comes from a rank queue: one bucket of positions per rank, and
over the buckets a bitmap in two levels, in which a find-first-set per level names the lowest
rank in use. Merging updates a linked list of positions; entries that a merge
made stale are skipped when they surface. A piece of n bytes therefore takes about n log n
steps, also where one piece is a whole document without a space.

Pieces repeat a lot, so each worker process keeps the ids of recent short pieces in a bounded memo,
also from one task to the next.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow.llm.words import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_PIECES = 500_000
MEMO_PIECE_CHARS = 64
BLOCK_RANKS = 256
SHORT_BYTES = 4096


def read_ranks(df_or_spark, path: str) -> dict[bytes, int]:
    """Token bytes to rank from a vocabulary file of lines ``<base64 token> <rank>``.

    The file is read through Spark, so any storage that Spark reaches will do. A path
    without a scheme is a file beside the driver program, as vocabularies are small.
    """
    if "://" in path:
        lines = [row.value for row in df_or_spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairEncoder:
    """Encodes pieces and texts by one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.memo: dict[str, list[int]] = {}
        size = max(ranks.values(), default=0) + 1
        # The rank queue is empty between pieces: positions by rank, and which ranks of each block have some.
        self.buckets: list[list[int]] = [[] for _ in range(size)]
        self.blocks = [0] * (size // BLOCK_RANKS + 1)
        self.bits = [1 << i for i in range(max(BLOCK_RANKS, len(self.blocks)))]

    def encode_piece(self, piece: bytes) -> list[int]:
        ranks, buckets, blocks, bits = self.ranks, self.buckets, self.blocks, self.bits
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        # Lists are faster, arrays smaller.
        row = list if n < SHORT_BYTES else partial(array, "q")
        after, before, waiting = row(range(1, n + 2)), row(range(-1, n)), row([-1]) * (n + 1)
        used = 0
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2], -1)
            if rank >= 0:
                waiting[i] = rank
                if bucket := buckets[rank]:
                    heappush(bucket, i)
                else:
                    bucket.append(i)
                    block = rank // BLOCK_RANKS
                    blocks[block] |= bits[rank % BLOCK_RANKS]
                    used |= bits[block]
        while used:
            block = (used & -used).bit_length() - 1
            lowest = blocks[block] & -blocks[block]
            rank = block * BLOCK_RANKS + lowest.bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                blocks[block] ^= lowest
                if not blocks[block]:
                    used ^= bits[block]
            if waiting[i] != rank:
                continue
            gone = after[i]
            end = after[gone]
            after[i] = end
            waiting[gone] = -1
            if end <= n:
                before[end] = i
            for at in (i, before[i]):
                if at >= 0:
                    middle = after[at]
                    rank = ranks.get(piece[at : after[middle]], -1) if middle < n else -1
                    if rank != waiting[at]:
                        waiting[at] = rank
                        if rank < 0:
                            continue
                        if bucket := buckets[rank]:
                            heappush(bucket, at)
                        else:
                            bucket.append(at)
                            block = rank // BLOCK_RANKS
                            blocks[block] |= bits[rank % BLOCK_RANKS]
                            used |= bits[block]
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> list[int]:
        memo, ids = self.memo, []
        for piece in self.split(text):
            known = memo.get(piece)
            if known is None:
                known = self.encode_piece(piece.encode())
                if len(piece) <= MEMO_PIECE_CHARS:
                    if len(memo) >= MEMO_PIECES:
                        memo.clear()
                    memo[piece] = known
            ids += known
        return ids


@lru_cache(maxsize=1)
def _worker_encoder(ranks: Broadcast, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(ranks.value, pattern)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with the token ids of each whole text in column ``ids`` (array of int), which replaces one of that name.

    NULL and empty texts get an empty array. Every byte must be a token of its own in the
    vocabulary, else a text with a missing byte fails the job. Rows stay where they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    kept = df.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared, pattern)
        for batch in batches:
            for part in text_slices(batch, text):
                values, offsets = array("i"), [0]
                for value in part.column(text):
                    values.extend(encoder.encode(value.as_py() or ""))
                    offsets.append(len(values))
                flat = pa.array(np.frombuffer(values, np.int32) if values else np.zeros(0, np.int32))
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids stand for in column ``decoded`` (binary), which replaces one of that name.

    NULL and empty arrays give empty bytes. An id outside the vocabulary, or a NULL among
    the ids, fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    kept = df.drop(decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(decoded, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens: list[bytes | None] = [None] * (max(shared.value.values(), default=-1) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        table = pa.array(tokens, pa.large_binary())
        for batch in batches:
            lists = batch.column(ids)
            used = lists.flatten()
            pieces = table.take(used)
            if pieces.null_count:
                raise ValueError("a token id is NULL or not in the vocabulary")
            ends = np.concatenate(([0], np.cumsum(np.asarray(pc.binary_length(pieces)), dtype=np.int64)))
            rows = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(lists).fill_null(0)), dtype=np.int64)))
            data = pieces.buffers()[2] or pa.py_buffer(b"")
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends[rows]), data])
            yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(pa.binary())], names=[*batch.schema.names, decoded])

    return kept.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: token count, SHA-256 of its ids joined by commas, and of the bytes they decode to."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
