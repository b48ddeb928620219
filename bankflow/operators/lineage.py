"""Row shaping for bronze tables: lineage columns, typed padding, stacking and flattening."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_system", "_batch_id")


def stamp_lineage(df: DataFrame, source_system: str, batch_id: str, clock: dt.datetime) -> DataFrame:
    """Keep every column in order and append the three lineage columns.

    ``clock`` is one instant for the whole run (it is a literal, so every row and every
    retry of a task sees the same value). Existing columns of the same names are replaced.
    """
    kept = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    return df.select(
        *kept,
        F.lit(clock).cast("timestamp").alias("_ingestion_timestamp"),
        F.lit(source_system).cast("string").alias("_source_system"),
        F.lit(batch_id).cast("string").alias("_batch_id"),
    )


def pad_typed_null(df: DataFrame, columns: T.StructType | list[T.StructField]) -> DataFrame:
    """Add each listed column that ``df`` lacks as a NULL of the listed type."""
    fields = columns.fields if isinstance(columns, T.StructType) else columns
    present = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in fields if f.name not in present]
    return df.select("*", *extra)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL matched by column name; a column a frame lacks is NULL in its rows.

    Column order is the first frame's, then each later frame's new columns. Columns
    present in several frames must agree in type, otherwise a ``TypeError`` is raised
    (an implicit cast could silently turn text into numbers).
    """
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    seen: dict[str, T.DataType] = {}
    for frame in frames:
        for f in frame.schema.fields:
            key = f.name.lower()
            if key in seen and seen[key] != f.dataType:
                raise TypeError(
                    f"column {f.name} is {seen[key].simpleString()} in one feed and "
                    f"{f.dataType.simpleString()} in another"
                )
            seen.setdefault(key, f.dataType)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def flatten_array(df: DataFrame, array_column: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``array_column`` with the element's fields as columns.

    Rows with a NULL or empty array produce nothing; columns not in ``keep`` are dropped.
    """
    return df.select(*keep, F.inline(F.col(array_column)))
