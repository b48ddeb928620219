"""Exact de-duplication by sorting contents.

Rows are range-partitioned by splitters that Spark samples from an abbreviated key (the
text's first characters, a hash of all of it, and the row's id) and sorted by it and the
whole text, so equal texts lie side by side. Each task walks its sorted rows and compares
neighbours in full. Because the id is part of the range key, copies of one text spread over
as many partitions as they fill; the walk
labels each row with its text's digest, and sizes are summed per label with partial sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.session import materialize

KEY_CHARS = 32


def labelled_texts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_sha256``, and ``again`` for a repeat of the same id and text.

    Texts are compared as they are; NULL counts as empty. Only texts that differ from the
    one before them are hashed, so copies cost a comparison each.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("body"))
    rows = rows.withColumns({"start": F.substring("body", 1, KEY_CHARS), "hash": F.xxhash64("body")})
    placed = rows.repartitionByRange("start", "hash", "id").sortWithinPartitions("start", "hash", "body", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_id, digest = None, None, ""
        for batch in batches:
            ids, digests, again = batch.column("id").to_pylist(), [], []
            for row_id, value in zip(ids, batch.column("body")):
                body = value.as_buffer()
                same = last is not None and body.equals(last)
                if not same:
                    last, digest = body, hashlib.sha256(body).hexdigest()
                digests.append(digest)
                again.append(same and row_id == last_id)
                last_id = row_id
            if last is not None:
                last = pa.py_buffer(last.to_pybytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.string()), pa.array(again, pa.bool_())], names=["id", "text_sha256", "again"])

    return placed.select("id", "body").mapInArrow(run, "id long, text_sha256 string, again boolean")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """What happens to each document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays (``keep_id``); of rows that repeat both
    id and text, one. A row without an id stays only where no copy has one. An empty table
    gives no rows.
    """
    labels, _ = materialize(labelled_texts(docs, id_col, text), "texts")
    groups = labels.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return labels.join(groups, "text_sha256").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("again")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``copy_groups`` drops."""
    kept = copy_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.withColumn("_sha", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    found = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_sha"] == kept["_sha"]), "left_semi")
    return found.dropDuplicates(["doc_id", "_sha"]).drop("_sha")
