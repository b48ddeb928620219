import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from bankflow.llm import piece_bpe
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    return piece_bpe.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_ids_and_texts_equal_the_librarys(docs_of, sample_docs, model, library):
    docs = docs_of(ODD_TEXTS + ["▁a ▁", "<s> <0x0A>", "  two  spaces  "]).unionByName(sample_docs).selectExpr("*", "1 as piece_ids", "2 as decoded")
    rows = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs, model), model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "")
        assert row.piece_ids == ids and row.decoded == library.decode(ids)


def test_random_words_and_long_texts_without_spaces(model, library):
    coder, rng = piece_bpe.PieceCoder(model), random.Random(5)
    for alphabet, size in (("ab", 4000), ("the ", 60), ("abcdefghijklmnopqrstuvwxyzäßé", 3000), (" a", 50), ("▁ .\n-=0", 60), ("a", 4097)):
        for _ in range(40):
            text = "".join(rng.choice(alphabet) for _ in range(size))
            assert coder.encode(text) == library.encode(text)


def test_any_ids_decode_as_the_library_does(model, library):
    coder, rng = piece_bpe.PieceCoder(model), random.Random(6)
    for _ in range(500):
        ids = [rng.choice((rng.randrange(300), rng.randrange(32000))) for _ in range(rng.randrange(12))]
        assert coder.decode(ids) == library.decode(ids)


def test_digests(docs_of, model, library):
    rows = {r.doc_id: r for r in piece_bpe.piece_digests(docs_of(["the cat", None]), model).collect()}
    ids = library.encode("the cat")
    assert (rows[0].n_tokens, rows[0].ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert rows[0].decoded_sha256 == hashlib.sha256(b"the cat").hexdigest()
    assert rows[1].n_tokens == 0 and rows[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert piece_bpe.piece_digests(docs_of(["x"]).limit(0), model).count() == 0
