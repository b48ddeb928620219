"""SentencePiece BPE: texts to ids and back, for models of type BPE with byte fallback.

The tokens of a text are unique, and so are those of each of its prefixes. A prefix is therefore
described by its last token alone: a token ends there if it can follow the last token of what stands
before it. An automaton of all pieces lists the tokens that end at each character, a test of each
pair tells which one it is, and the ids are read off backwards. Two tokens can follow each other
if merging their joined characters, best score first, gives just these two. Verdicts on pairs are kept,
so a text takes time in proportion to its length, also where it has no space.

Texts are cut where no merge reaches across: in front of spaces and between letters and symbols that no piece joins, for example. Each worker process keeps the ids of recent short words in a bounded memo.
"""

from __future__ import annotations

import codecs
import re
import weakref
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from bankflow.llm.words import text_slices

SPACE = "▁"
MEMO_WORDS = 250_000
MEMO_WORD_CHARS = 64
MEMO_PAIRS = 1_000_000
DECODED_ROWS = 500
NOTHING = -1


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file. A path without a scheme is a file beside the driver program; others are read through Spark."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


class Verdicts(dict):
    """For one token, whether it can follow another; worked out when first asked for."""

    def __init__(self, coder: PieceCoder, token: int):
        self.coder, self.token = weakref.proxy(coder), token

    def __missing__(self, before: int) -> bool:
        self.coder.make_room_for_pair()
        self[before] = fits = self.coder.follows(before, self.token)
        return fits


class Words(dict):
    """The ids of words. Short ones are kept, ``MEMO_WORDS`` at most."""

    def __init__(self, coder: PieceCoder):
        self.coder = weakref.proxy(coder)

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.coder.encode_word(word)
        if len(word) <= MEMO_WORD_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceCoder:
    """Encodes and decodes texts by one model."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.bytes = {}
        self.surfaces = []
        self.scores: dict[str, float] = {}
        self.pieces = ahocorasick.Automaton()
        self.texts: list[str] = []
        for token in range(size):
            piece = self.model.id_to_piece(token)
            self.texts.append(piece)
            surface = piece.encode()
            if self.model.is_byte(token):
                surface = bytes([int(piece[3:5], 16)])
                self.bytes[surface[0]] = token
            elif self.model.is_control(token):
                surface = b""
            elif self.model.is_unknown(token):
                surface = " ⁇ ".encode()
            else:
                self.scores[piece] = self.model.get_score(token)
                self.pieces.add_word(piece, (len(piece), token, Verdicts(self, token)))
            self.surfaces.append(surface)
        self.pieces.make_automaton()
        self.cut = re.compile(self._cuts()).findall
        self.words = Words(self)
        self.n_pairs = 0

    def _cuts(self) -> str:
        """A pattern of what can be merged on its own, as no piece reaches across its ends."""
        pairs = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        if any(pair[1] == SPACE != pair[0] for pair in pairs):
            return r"(?s).+"
        joined = set("".join(pairs))
        symbols = {char for char in map(chr, range(128)) if char in joined and not char.isalnum()} | {SPACE}
        alone = {char for char in map(chr, range(128)) if char not in joined}
        leading = {pair[0] for pair in pairs if pair[1] in symbols} - symbols
        written = lambda chars: re.escape("".join(sorted(chars)))
        ends = written(symbols | alone)
        word = f"{SPACE}*+[^{ends}{written(leading)}]++(?=[{ends}]|\\Z)"
        return f"{word}|{SPACE}*[^{SPACE}{written(alone)}]+|{SPACE}+|(?s:.)"

    def follows(self, before: int, token: int) -> bool:
        """Whether merging the characters of both tokens gives these two; with ``NOTHING`` before, the token alone."""
        first = self.texts[before] if before >= 0 else ""
        parts = [*first, *self.texts[token]]
        edge = len(first)  # where the second token starts, or -1 once a merge has crossed it
        scores = self.scores
        while len(parts) > 1:
            found = [(scores[pair], -i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in scores]
            if not found:
                break
            at = -max(found)[1]
            if at + 1 == edge:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            edge -= at + 1 < edge
        return len(parts) == (2 if first else 1)

    def make_room_for_pair(self) -> None:
        self.n_pairs += 1
        if self.n_pairs > MEMO_PAIRS:
            self.n_pairs = 1
            for _, _, verdicts in self.pieces.values():
                verdicts.clear()

    def encode_word(self, text: str) -> tuple[int, ...]:
        """The ids of normalised text on its own."""
        last = [NOTHING] * (len(text) + 1)  # last[-1] stands for the empty prefix
        for end, (size, token, can_follow) in self.pieces.iter(text):
            if last[end] < 0 and can_follow[last[end - size]]:
                last[end] = token
        ids, end, texts = [], len(text) - 1, self.texts
        while end >= 0:
            token = last[end]
            if token >= 0:
                ids.append(token)
                end -= len(texts[token])
            else:
                ids += [self.bytes[byte] for byte in reversed(text[end].encode())]
                end -= 1
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.words.__getitem__, self.cut(self.model.normalize(text)))))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids. A byte that is no part of a character gives a replacement mark."""
        text = b"".join([self.surfaces[token] for token in ids]).decode("utf-8", "one_mark_per_byte")
        return text.removeprefix(SPACE).replace(SPACE, " ")


@lru_cache(maxsize=1)
def _worker_coder(model: bytes) -> PieceCoder:
    """The coder of a worker process, which serves all jobs with the same model."""
    return PieceCoder(model)


def encode_pieces(df: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``df`` with the ids of each whole text in column ``ids`` (array of int), which replaces one of that name.

    NULL and empty texts get an empty array. Characters outside the vocabulary become one id per byte. Rows stay where they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = df.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(shared.value)
        for batch in batches:
            for part in text_slices(batch, text):
                values, offsets = array("i"), [0]
                for value in part.column(text):
                    values.extend(coder.encode(value.as_py() or ""))
                    offsets.append(len(values))
                flat = pa.array(np.frombuffer(values, np.int32) if values else np.zeros(0, np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)], names=[*part.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_pieces(df: DataFrame, model: bytes, ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the text that the ids stand for in column ``decoded``, which replaces one of that name.

    NULL and empty arrays give an empty text. An id outside the vocabulary, or a NULL among the ids, fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = df.drop(decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(decoded, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(shared.value)
        for whole in batches:
            for batch in (whole.slice(k, DECODED_ROWS) for k in range(0, whole.num_rows, DECODED_ROWS)):
                flat, sizes = batch.column(ids).flatten(), batch.column(ids).value_lengths().fill_null(0)
                if flat.null_count:
                    raise ValueError("an id is NULL")
                flat, bounds = np.asarray(flat), accumulate(sizes.to_pylist(), initial=0)
                texts = [coder.decode(flat[a:b].tolist()) for a, b in pairwise(bounds)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, decoded])

    return kept.mapInArrow(run, schema)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids joined by commas, and of the text they decode to."""
    coded = decode_pieces(encode_pieces(docs.select("doc_id", "text"), model).drop("text"), model)
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
