"""Streaming card authorisation loads: bronze ingest, hourly merchant counts, de-duplication."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankflow import schemas
from bankflow.functions.columns import money, parse_iso_timestamp
from bankflow.operators.lineage import pad_typed_null, stamp_lineage
from bankflow.plans.ingest import bronze_auths
from bankflow.session import use_utc
from bankflow.sinks.tables import write_partitions


def auth_file_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Authorisation JSON Lines files arriving in ``folder``, read with the declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.CARD_AUTH).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def epoch_batch_id(checkpoint: str, epoch_id: int, prefix: str = "stream") -> str:
    """A micro-batch's id. It names the stream by its checkpoint folder, since every stream counts its epochs from zero."""
    return f"{prefix}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{epoch_id:08d}"


def start_card_ingest(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    *,
    source_system: str = "card_processor",
    batch_prefix: str = "stream",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Continuously load authorisation files into the bronze card table, which batch loads write too.

    Each micro-batch gets the batch id ``<prefix>-<stream>-<epoch>`` and one clock, and is written
    as its own ``_batch_id`` partition; a replayed epoch overwrites its partition.
    """
    stream = auth_file_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        clock, batch_id = dt.datetime.now(dt.timezone.utc), epoch_batch_id(checkpoint, epoch_id, batch_prefix)
        stamped = stamp_lineage(pad_typed_null(bronze_auths(batch), schemas.CARD_BRONZE), source_system, batch_id, clock)
        write_partitions(stamped, target, "_batch_id", value=batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def start_windowed_counts(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    *,
    allowance: str = "4 days",
    window: str = "1 hour",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly authorisation counts and amounts per merchant by event time.

    Event time is ``auth_ts`` read as ISO-8601; records without a parseable time are
    dropped. The watermark (``allowance`` behind the latest event time) bounds the state.
    A window is written once, when the watermark has passed its end, in the partition of
    ``target`` that its micro-batch owns. The last windows stay open until later records arrive;
    a feed that ends can close them with one record dated later than the allowance.
    """
    events = auth_file_stream(spark, folder, max_files_per_trigger=max_files_per_trigger).select(
        "merchant_id", parse_iso_timestamp("auth_ts").alias("event_time"), money("auth_amount").alias("amt")
    )
    counts = (
        events.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", allowance)
        .groupBy(F.window("event_time", window), "merchant_id")
        .agg(F.count(F.lit(1)).cast("long").alias("auths"), F.sum("amt").cast("decimal(18,2)").alias("amount"))
    )
    rows = counts.select(
        "merchant_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "auths",
        "amount",
    )

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_id = epoch_batch_id(checkpoint, epoch_id)
        write_partitions(batch.withColumn("_batch_id", F.lit(batch_id)), target, "_batch_id", value=batch_id)

    writer = rows.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def start_auth_dedup(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    *,
    allowance: str = "4 days",
    batch_prefix: str = "dedup",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Drop redelivered authorisations, keeping the first copy of each event_id.

    A copy is recognised if it arrives within ``allowance`` of the first one. Arrival is when the
    stream reads a record, so records without a parseable time are treated like the others, none is
    ever too late, and an event id leaves the state after the allowance.
    """
    stream = auth_file_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", allowance)
    unique = arrived.dropDuplicatesWithinWatermark(["event_id"]).drop("_arrived")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_id = epoch_batch_id(checkpoint, epoch_id, batch_prefix)
        write_partitions(batch.withColumn("_batch_id", F.lit(batch_id)), target, "_batch_id", value=batch_id)

    writer = unique.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)
