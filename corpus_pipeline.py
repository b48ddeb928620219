"""From raw documents to token ids: the stages of a training corpus.

Each stage takes what the one before it wrote, and all but the last return documents with
the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bankflow.llm import bpe, exact_dedup, jaccard_join, quality_classifier, source_mixing
from bankflow.llm.jobs import VOCABULARY
from bankflow.session import materialize
from bankflow.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality_classifier.keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return jaccard_join.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.mix_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, token_ids`` of every document."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), ranks).drop("text")


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the whole corpus in ``sf_dir``. Each stage is written to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
