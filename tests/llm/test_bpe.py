import base64
import hashlib
import os
import random

import pytest
import tiktoken

from bankflow.llm import bpe
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_tiktokens_and_decode_to_the_text(spark, docs_of, sample_docs, ranks, reference):
    docs = docs_of(ODD_TEXTS).unionByName(sample_docs)
    coded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(coded) == docs.count()
    for row in coded:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_long_pieces_without_breaks(ranks, reference):
    encoder = bpe.BytePairEncoder(ranks)
    rng = random.Random(4)
    for alphabet, size in (("ab", 3000), ("the", 20000), ("abcdefghijklmnopqrstuvwxyzäßé", 5000), ("a", 4097)):
        text = "".join(rng.choice(alphabet) for _ in range(size))
        assert encoder.encode(text) == reference.encode_ordinary(text)


def test_every_character_class_is_split_alike(ranks, reference):
    encoder = bpe.BytePairEncoder(ranks)
    for start in range(0, 0x3100, 64):
        text = "".join(f"a{chr(c)}1{chr(c)}{chr(c)} b" for c in range(start, start + 64))
        assert encoder.encode(text) == reference.encode_ordinary(text)


def test_ties_go_to_the_leftmost_pair():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaaa": 257}
    assert bpe.BytePairEncoder(ranks).encode("aaaaa") == [257, 97]


def test_digests(docs_of, ranks):
    rows = {r.doc_id: r for r in bpe.token_digests(docs_of(["the cat", None]), ranks).collect()}
    assert rows[0].decoded_sha256 == hashlib.sha256(b"the cat").hexdigest()
    assert rows[1].n_tokens == 0 and rows[1].ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_column_names_that_clash_and_empty_tables(docs_of, ranks):
    docs = docs_of(["one"]).selectExpr("*", "1 as token_ids", "2 as decoded")
    row = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).first()
    assert bytes(row.decoded) == b"one" and row.source == "a"
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_unknown_ids_are_refused(spark, ranks):
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode_ids(spark.createDataFrame([([1, None],)], "token_ids array<int>"), ranks).collect()


def test_vocabulary_read_through_spark(spark, tmp_path):
    path = tmp_path / "tiny.tiktoken"
    path.write_text(f"{base64.b64encode(b'a').decode()} 0\n")
    assert bpe.read_ranks(spark, f"file://{path}") == bpe.read_ranks(spark, str(path)) == {b"a": 0}
