"""Ready-made jobs over a folder of text tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm import bpe, exact_dedup, jaccard_join, language_model, line_dedup, personal_data, piece_bpe, quality_classifier, quality_rules, source_mixing, url_filter, vector_codes
from bankflow.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenize_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the token ids, and of the text decoded from them, per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.token_digests(_documents(spark, tables_dir), bpe.read_ranks(spark, path))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a model of nine tenths of them; the other tenth is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scores = language_model.score_texts(_documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 75 % of their five-word shingles."""
    return jaccard_join.near_copy_classes(_documents(spark, tables_dir))


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by site rules and by rules mined from them."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document."""
    return quality_classifier.score_quality(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one, exactly or with up to two edits."""
    return line_dedup.drop_repeated_lines(_documents(spark, tables_dir)).select("doc_id", "n_lines", "n_dropped", "text")


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_dedup.copy_groups(_documents(spark, tables_dir))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.span_report(_documents(spark, tables_dir))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.rule_report(_documents(spark, tables_dir))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by target weight takes from every document."""
    return source_mixing.words_taken(_documents(spark, tables_dir))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short code of every embedding, with the error of the code and of all with the same label."""
    return vector_codes.code_report(read_table(spark, tables_dir, "embeddings"))


def piece_ids_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of SentencePiece ids and digests of the ids, and of the text decoded from them, per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return piece_bpe.piece_digests(_documents(spark, tables_dir), piece_bpe.read_model(spark, path))
