"""Incremental-load marks: cursor filters, the next mark, and a table-backed mark store.

A mark is the greatest cursor (change time) a pipeline has loaded. Marks are kept as an
append-only log ``(seq, pipeline_id, watermark_value, batch_id, set_at)``; a pipeline's
current mark is its write with the greatest ``seq``, so the last write wins and a mark can
be rewound for a backfill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.functions.columns import WHITESPACE, parse_iso_timestamp
from bankflow.sinks.tables import ensure_schema, table_exists

EPOCH_MARK = "1970-01-01T00:00:00Z"


def parse_mark(text: str) -> dt.datetime:
    """ISO-8601 mark text to an aware UTC datetime; text without offset is UTC."""
    value = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def mark_text(instant: dt.datetime) -> str:
    """An instant as UTC ISO-8601 text ending in ``Z`` (microseconds kept when present)."""
    utc = instant.astimezone(dt.timezone.utc) if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    text = utc.strftime("%Y-%m-%dT%H:%M:%S")
    if utc.microsecond:
        text += f".{utc.microsecond:06d}"
    return text + "Z"


def filter_missing_cursor(df: DataFrame, cursor: str) -> DataFrame:
    """Drop rows whose cursor is absent: NULL, or for text also empty or all white space."""
    c = F.col(cursor)
    if dict(df.dtypes)[cursor] == "string":
        return df.where(c.isNotNull() & (F.btrim(c, F.lit(WHITESPACE)) != ""))
    return df.where(c.isNotNull())


def _mark_literal(mark: str | dt.datetime) -> Column:
    instant = parse_mark(mark) if isinstance(mark, str) else mark
    return F.lit(instant)


def filter_after_mark(df: DataFrame, cursor: str, mark: str | dt.datetime) -> DataFrame:
    """Rows whose cursor is strictly after ``mark``, compared as instants.

    The mark becomes a typed literal, so the comparison is pushed into the Parquet or
    JDBC scan. NULL cursors never pass.
    """
    return df.where(F.col(cursor) > _mark_literal(mark))


def max_cursor(df: DataFrame, cursor: str, mark: str | dt.datetime) -> DataFrame:
    """One row: ``next_mark`` (greatest cursor after ``mark``, else ``mark``) and ``rows_after_mark``."""
    lit = _mark_literal(mark)
    after = df.where(F.col(cursor) > lit)
    return after.agg(
        F.coalesce(F.max(cursor), lit.cast("timestamp")).alias("next_mark"),
        F.count(F.lit(1)).cast("long").alias("rows_after_mark"),
    )


def current_marks(log: DataFrame) -> DataFrame:
    """Each pipeline's latest mark write: ``pipeline_id, watermark_value, batch_id, seq``.

    ``max_by`` is a hash aggregate with a map-side partial step, so a long log is reduced
    before it is shuffled.
    """
    latest = log.groupBy("pipeline_id").agg(
        F.max_by(F.struct("watermark_value", "batch_id", "seq"), F.col("seq")).alias("m")
    )
    return latest.select("pipeline_id", "m.watermark_value", "m.batch_id", "m.seq")


def lookup_marks(log: DataFrame, pipelines: list[str], default: str = EPOCH_MARK) -> DataFrame:
    """The current mark of each asked pipeline, or ``default`` when it has none.

    Returns ``pipeline_id, watermark_value, found, mark_instant``; text that does not parse
    gives a NULL instant.
    """
    spark = log.sparkSession
    asked = spark.createDataFrame([(p,) for p in pipelines], "pipeline_id string")
    cur = current_marks(log).select("pipeline_id", "watermark_value")
    joined = asked.join(cur, "pipeline_id", "left")
    value = F.coalesce(F.col("watermark_value"), F.lit(default))
    return joined.select(
        "pipeline_id",
        value.alias("watermark_value"),
        F.col("watermark_value").isNotNull().alias("found"),
        parse_iso_timestamp(value).alias("mark_instant"),
    )


def mark_rewinds(log: DataFrame) -> DataFrame:
    """Mark writes that moved a pipeline's mark to an earlier instant than its previous one.

    Unparseable marks are skipped and do not break the sequence. The window is per
    pipeline over its mark writes, which number one per run.
    """
    parsed = log.select("pipeline_id", "seq", "batch_id", parse_iso_timestamp("watermark_value").alias("new_mark"))
    parsed = parsed.where(F.col("new_mark").isNotNull())
    w = Window.partitionBy("pipeline_id").orderBy("seq")
    with_prev = parsed.withColumn("previous_mark", F.lag("new_mark").over(w))
    rewinds = with_prev.where(F.col("new_mark") < F.col("previous_mark"))
    return rewinds.select(
        "pipeline_id",
        F.col("seq").cast("long"),
        "batch_id",
        "previous_mark",
        "new_mark",
        F.floor((F.unix_micros("previous_mark") - F.unix_micros("new_mark")) / F.lit(1_000_000)).cast("long").alias(
            "rewind_seconds"
        ),
    )


class MarkStore:
    """Marks kept in an append-only catalog table (one writer per pipeline)."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table
        if "." in table:
            ensure_schema(spark, table.rpartition(".")[0])
        if not table_exists(spark, table):
            spark.createDataFrame([], schemas.MARK_LOG).write.saveAsTable(table)

    def log(self) -> DataFrame:
        return self.spark.table(self.table)

    def copy_from(self, log: DataFrame) -> None:
        """Append existing mark writes (for example a migrated log) to the store."""
        log.select(*schemas.MARK_LOG.fieldNames()).write.insertInto(self.table)

    def current(self) -> DataFrame:
        return current_marks(self.log())

    def get(self, pipeline_id: str, default: str = EPOCH_MARK) -> str:
        """The pipeline's current mark text, or ``default``."""
        row = self.log().where(F.col("pipeline_id") == pipeline_id).agg(
            F.max_by("watermark_value", "seq").alias("v")
        ).first()
        return row["v"] if row and row["v"] is not None else default

    def has_batch(self, pipeline_id: str, batch_id: str) -> bool:
        log = self.log()
        return bool(log.where((F.col("pipeline_id") == pipeline_id) & (F.col("batch_id") == batch_id)).limit(1).count())

    def set(self, pipeline_id: str, value: str | dt.datetime, batch_id: str, set_at: dt.datetime | None = None) -> None:
        """Write a new mark (stored as UTC text ending in ``Z``); the last write wins."""
        self.set_text(pipeline_id, mark_text(value if isinstance(value, dt.datetime) else parse_mark(value)), batch_id, set_at)

    def set_text(self, pipeline_id: str, text: str, batch_id: str, set_at: dt.datetime | None = None) -> None:
        """Write a new mark as it is, for positions that are no times, such as page numbers."""
        row = self.log().agg(F.coalesce(F.max("seq"), F.lit(0)).alias("s")).first()
        seq = int(row["s"]) + 1
        when = set_at or dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(seq, pipeline_id, text, batch_id, when)], schemas.MARK_LOG).write.insertInto(
            self.table
        )
