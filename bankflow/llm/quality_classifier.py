"""Quality classification by co-training two views of a document.

One classifier sees the text (how often each byte occurs, how words repeat), the other the
metadata (language, source, length). Both learn from labelled documents. In each round, each
labels the unlabelled documents that it is sure of for the other, and both learn again. On
labelled documents that neither has seen, a last model calibrates the two views and weighs
them into one probability, by which all documents are judged.

Features of every document are stored once. Training reads at most ``MAX_LABELLED`` labelled documents; in each round all
others are scored, and of those that a view is sure of, about ``MAX_TAUGHT`` teach the other. Both samples go by a hash of the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.llm.words import ngram_hashes, text_slices, word_hashes
from bankflow.session import materialize, remove_own_folder

MAX_LABELLED = 20_000
MAX_TAUGHT = 10_000
ROUNDS = 2
SURE = 0.98
HELD_OUT_TENTHS = 3
KEEP_FROM = 0.5
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of its ASCII byte shares, and shares of distinct words and word pairs."""
    out = np.zeros((len(texts), 131))
    words, bounds = word_hashes(texts)
    pairs = ngram_hashes(words, 2)
    for i, value in enumerate(texts):
        data = np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid and len(value.as_buffer()) else np.zeros(0, np.uint8)
        shares = np.bincount(data, minlength=256) / max(len(data), 1)
        out[i, :128] = np.sqrt(shares[:128])
        out[i, 128] = np.sqrt(shares[128:].sum())
        a, b = bounds[i], bounds[i + 1]
        out[i, 129] = len(np.unique(words[a:b])) / max(b - a, 1) * min(1.0, (b - a) / 20)
        out[i, 130] = len(np.unique(pairs[a : max(a, b - 1)])) / max(b - a - 1, 1)
    return out


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Language and source as hashed indicators, and the logarithm of the length."""
    out = np.zeros((batch.num_rows, LANGUAGE_BUCKETS + SOURCE_BUCKETS + 1))
    for name, buckets, first in (("lang", LANGUAGE_BUCKETS, 0), ("source", SOURCE_BUCKETS, LANGUAGE_BUCKETS)):
        for i, value in enumerate(batch.column(name).to_pylist()):
            out[i, first + zlib.crc32(repr(value).encode()) % buckets] = 1
    out[:, -1] = np.log1p(np.maximum(np.asarray(batch.column("n_chars").fill_null(0), dtype=float), 0)) / 10
    return out


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id, text_view, metadata_view`` (arrays of float)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                views = [pa.array(list(x), pa.list_(pa.float32())) for x in (text_features(part.column("text")), metadata_features(part))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *views], names=["doc_id", "text_view", "metadata_view"])

    return docs.mapInArrow(run, "doc_id long, text_view array<float>, metadata_view array<float>")


def _logit(weights: np.ndarray, view: str) -> Column:
    """The linear score of a view's features; the last weight is the constant."""
    products = F.zip_with(view, F.array(*map(F.lit, weights[:-1].tolist())), lambda x, w: x * w)
    return F.aggregate(products, F.lit(float(weights[-1])), lambda total, x: total + x)


def _fit(rows: DataFrame, view: str) -> np.ndarray:
    """Weights of a logistic regression. The sample is small, so one task reads it and a step costs one short job."""
    examples = rows.select(array_to_vector(F.col(view)).alias("x"), "label").coalesce(1)
    model = LogisticRegression(featuresCol="x", labelCol="label", regParam=0.001, maxIter=25).fit(examples)
    return np.append(model.coefficients.toArray(), model.intercept)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the text view, the metadata view, and of their combination.

    Documents with a NULL or contradictory label count as unlabelled, as do labelled ones beyond ``MAX_LABELLED``. Labels of only one value,
    or none, give models that return that value's share (1 without labels), so that nothing is rejected for want of examples.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen, _ = materialize(known.select("doc_id", F.col("label").cast("double")).orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED), "labels")
    rows, folder = materialize(_features(_inputs(docs)), "features")
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(10)) < HELD_OUT_TENTHS
    labelled, _ = materialize(rows.join(F.broadcast(chosen), "doc_id").withColumn("held_out", fold), "labelled")
    taught, held_out = labelled.where("NOT held_out").drop("held_out"), labelled.where("held_out")
    if min(part.select("label").distinct().count() for part in (taught, held_out)) < 2:
        remove_own_folder(spark, folder)
        return np.zeros(132), np.zeros(LANGUAGE_BUCKETS + SOURCE_BUCKETS + 2), np.array([0.0, 0.0, 10.0])
    pool = rows.join(F.broadcast(chosen), rows["doc_id"].eqNullSafe(chosen["doc_id"]), "left_anti")
    views, extra = ("text_view", "metadata_view"), {}
    for turn in range(rounds + 1):
        weights = {view: _fit(taught.select(view, "label").unionByName(extra[view]) if view in extra else taught, view) for view in views}
        if turn < rounds:
            for view, other in (views, views[::-1]):
                extra[other] = _sure_labels(pool, weights, view, other)
    remove_own_folder(spark, folder)
    both = held_out.select("label", F.array(*[_logit(weights[view], view) for view in views]).alias("logits"))
    return weights["text_view"], weights["metadata_view"], _fit(both, "logits")


def _sure_labels(pool: DataFrame, weights: dict[str, np.ndarray], view: str, other: str) -> DataFrame:
    """View ``other`` of documents that ``view`` is sure of, with the ``label`` it gives them: all, or a share that makes about ``MAX_TAUGHT``.

    Where the other view is sure of the opposite, neither teaches.
    """
    logit, certain = _logit(weights[view], view), float(np.log(SURE / (1 - SURE)))
    sure = pool.where((F.abs(logit) >= certain) & (_logit(weights[other], other) * F.signum(logit) > -certain))
    share = min(1.0, MAX_TAUGHT / max(sure.count(), 1))
    part = F.pmod(F.xxhash64(F.lit("taught"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000
    return materialize(sure.where(part).select(other, (logit > 0).cast("double").alias("label")), "taught")[0]


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text", "lang", "source", F.col("n_chars").cast("long"))


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _judge(batch: pa.RecordBatch, text_weights: np.ndarray, metadata_weights: np.ndarray, combined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of good quality by the text, by the metadata, and by both."""
    text = text_features(batch.column("text")) @ text_weights[:-1] + text_weights[-1]
    metadata = metadata_features(batch) @ metadata_weights[:-1] + metadata_weights[-1]
    return _chance(text), _chance(metadata), _chance(combined[0] * text + combined[1] * metadata + combined[2])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_score, metadata_score, quality, kept`` for every row of ``docs``.

    The scores are probabilities of good quality by each view and by both. NULL texts count as
    empty, NULL metadata as a value of its own.
    """
    weights = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = _judge(part, *weights)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, scores), pa.array(scores[2] >= KEEP_FROM)], names=["doc_id", "text_score", "metadata_score", "quality", "kept"])

    return _inputs(docs).mapInArrow(run, "doc_id long, text_score double, metadata_score double, quality double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that are judged to be of poor quality. All columns stay, and no row moves."""
    weights = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(_judge(part, *weights)[2] >= KEEP_FROM))

    return docs.mapInArrow(run, docs.schema)
