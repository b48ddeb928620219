"""Compressing vectors to short codes by a codebook for each part of them.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in its
position's codebook. Codebooks are improved in Lloyd rounds with resident members: parts lie partitioned by
position, entry and salt, so each partition owns the members of a few entries and sums them where they
are. After an update every part looks for its nearest entry in place. Parts that keep their
entry stay in their partition, and only those that change it migrate in the next shuffle. The salt
splits entries with many members.

All arithmetic is on integers, so results don't depend on the order or partitioning of rows. Only the
codebooks, at most ``ENTRIES`` entries for each position, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators.hot_keys import join_totals
from bankflow.session import materialize, remove_own_folder, scratch_dir

POSITIONS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Members of an entry that one owner holds, roughly.
OWNED_ROWS = 2_000
#: Squared distances below this are exact in floating point.
EXACT = 1 << 53

_PART = "row long, position int, entry int, values array<long>"


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` without rows whose vector is NULL or has NULL or non-finite components; the others' become integers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(F.col(vector).isNotNull() & finite).withColumn(vector, whole)


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row of ``values``, the lowest of equals, and the squared distance to it."""
    largest = max(int(np.abs(values).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 8 * values.shape[1] * largest**2 < EXACT else object
    x, y = values.astype(kind), entries.astype(kind)
    distances = (y * y).sum(axis=1) - 2 * (x @ y.T)
    found = distances.argmin(axis=1)
    return found, (distances[np.arange(len(x)), found] + (x * x).sum(axis=1)).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _assigned(parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``parts`` with the nearest ``entry``, the ``distance`` to it, and ``moved``: whether the entry is another than before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            position, before = np.asarray(batch.column("position")), np.asarray(batch.column("entry"))
            values = _matrix(batch.column("values"))
            entry, distance = np.zeros(len(values), np.int32), np.zeros(len(values), np.int64)
            for p in np.unique(position):
                here = position == p
                entry[here], distance[here] = nearest_entries(values[here], codebooks[p])
            columns = [batch.column("row"), batch.column("position"), pa.array(entry), batch.column("values"), pa.array(distance), pa.array(entry != before)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "position", "entry", "values", "distance", "moved"])

    return parts.select("row", "position", "entry", "values").mapInArrow(run, f"{_PART}, distance long, moved boolean")


def _member_sums(parts: DataFrame, width: int) -> DataFrame:
    """``position, entry, members`` and the sum of the members' values in columns ``s0, s1, ...``; owners add up what they hold first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner = np.asarray(batch.column("position"), np.int64) * ENTRIES + np.asarray(batch.column("entry"))
                order = np.argsort(owner, kind="stable")
                owners, starts, members = np.unique(owner[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(_matrix(batch.column("values"))[order], starts, axis=0)
                columns = [owners // ENTRIES, owners % ENTRIES, members, *sums.T]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c, np.int64)) for c in columns], names=["position", "entry", "members", *names])

    names = [f"s{i}" for i in range(width)]
    sums = parts.select("position", "entry", "values").mapInArrow(run, ", ".join(f"{name} long" for name in ["position", "entry", "members", *names]))
    return sums.groupBy("position", "entry").agg(*[F.sum(name).alias(name) for name in ["members", *names]])


def _at_home(parts: DataFrame, members: np.ndarray) -> DataFrame:
    """``parts`` where those that moved go to the partition that owns their entry, and the others stay."""
    salts = F.lit([int(n) for n in np.maximum(1, -(-members.reshape(-1) // OWNED_ROWS))])
    salt = F.pmod(F.xxhash64("row"), F.get(salts, F.col("position") * ENTRIES + F.col("entry")))
    moving = parts.where("moved").withColumn("salt", salt).repartition("position", "entry", "salt").drop("salt")
    return parts.where("NOT moved").unionByName(moving)


def _stored(parts: DataFrame) -> tuple[DataFrame, str]:
    """``parts`` written to the shared checkpoint folder, those that moved apart from the others."""
    spark, path = parts.sparkSession, scratch_dir(parts.sparkSession, "parts")
    parts.write.partitionBy("moved").parquet(path)
    return spark.read.schema(parts.schema).parquet(path), path


def compress_vectors(vectors: DataFrame, id_col: str, vector: str, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``.

    ``codes`` has the other columns of ``vectors`` with ``code``, the entry numbers in order of position, two hexadecimal digits each,
    and ``error``, the squared distance between the vector in whole steps of ``1 / SCALE`` and what the code stands for. ``codebooks[p][e]`` is
    entry ``e`` of position ``p``.

    Rows whose vector is NULL or has NULL or non-finite components are left out. The first entries are the parts of the
    ``ENTRIES`` smallest ids, or of all if there are fewer; rows that share an id stand in order of their values. Repeated rows are coded each.
    No rows give no codes and empty codebooks. Vectors of unequal lengths, or of a length that ``POSITIONS`` doesn't divide, are refused.
    """
    spark = vectors.sparkSession
    numbered = whole_vectors(vectors.drop("code", "error"), vector).withColumn("_row", F.monotonically_increasing_id())
    rows, _ = materialize(numbered, "vectors")
    sizes = [r[0] for r in rows.select(F.size(vector)).distinct().limit(2).collect()]
    if len(sizes) > 1 or any(size % POSITIONS or not size for size in sizes):
        raise ValueError(f"vectors must have one length, a multiple of {POSITIONS}, but have {sizes}")
    if not sizes:
        return rows.drop(vector, "_row").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), np.zeros((POSITIONS, 0, 0), np.int64)
    width = sizes[0] // POSITIONS
    first = rows.select(id_col, vector).orderBy(F.col(id_col).asc_nulls_last(), vector).limit(ENTRIES).collect()
    codebooks = np.array([r[vector] for r in first], np.int64).reshape(len(first), POSITIONS, width).transpose(1, 0, 2).copy()

    cut = F.transform(F.sequence(F.lit(0), F.lit(POSITIONS - 1)), lambda p: F.slice(vector, p * width + 1, width))
    parts = rows.select(F.col("_row").alias("row"), F.posexplode(cut).alias("position", "values")).withColumn("entry", F.lit(-1))
    state, folder = _stored(_assigned(parts, codebooks))
    for _ in range(rounds):
        members = np.zeros((POSITIONS, ENTRIES), np.int64)
        for r in state.groupBy("position", "entry").count().collect():
            members[r["position"], r["entry"]] = r["count"]
        resident = _at_home(state, members)
        for r in _member_sums(resident, width).collect():
            codebooks[r["position"], r["entry"]] = np.array(r[3:], np.int64) // r["members"]
        state, following = _stored(_assigned(resident, codebooks))
        remove_own_folder(spark, folder)
        folder = following

    entry = lambda p: F.lower(F.lpad(F.hex(F.max(F.when(F.col("position") == p, F.col("entry")))), 2, "0"))
    coded = state.groupBy(F.col("row").alias("_row")).agg(F.concat(*map(entry, range(POSITIONS))).alias("code"), F.sum("distance").alias("error"))
    return rows.drop(vector).join(coded, "_row").drop("_row"), codebooks


def code_report(vectors: DataFrame) -> DataFrame:
    """Per vector its code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(vectors.select("vec_id", "embedding", "label"), "vec_id", "embedding")
    written = ",".join(map(str, codebooks.reshape(-1).tolist()))
    stored, _ = materialize(codes, "codes")
    totals = stored.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_rows"))
    joined = join_totals(stored, totals, "label", "_rows")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"))
