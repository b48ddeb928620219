"""Following the hold that each card authorisation places on a member's money, as authorisations and clearings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankflow import schemas
from bankflow.functions.columns import parse_iso_timestamp, utc_date
from bankflow.sinks.tables import write_partitions
from bankflow.streaming.cards import _start, auth_file_stream, epoch_batch_id


def clearing_file_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headed CSV files of card clearings arriving in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.CARD_CLEARING).options(header=True, mode="FAILFAST", escape='"', enforceSchema=False, multiLine=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def start_card_holds(
    spark: SparkSession,
    auth_folder: str,
    clearing_folder: str,
    target: str,
    checkpoint: str,
    *,
    days: int = 7,
    allowance: str = "30 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each authorisation's hold to ``target`` once its outcome is final: cleared, or expired after ``days``.

    A clearing settles the authorisation with its event id if it is posted from a day before to ``days`` after it; the earliest one
    releases the hold. Both feeds are one stream of dated events, and an event id's session stays in the state until nothing within reach of it
    can arrive any more, which is ``allowance`` behind the latest date. Redelivered authorisations fall into the same session. Neither
    the order of arrival within the allowance nor a restart changes a hold. Authorisations without a readable time are left out.
    """
    auths = auth_file_stream(spark, auth_folder, max_files_per_trigger=max_files_per_trigger).select(
        "event_id", utc_date(parse_iso_timestamp("auth_ts")).alias("day"), F.struct("member_id", "auth_amount").alias("held")
    )
    clearings = clearing_file_stream(spark, clearing_folder, max_files_per_trigger=max_files_per_trigger).select("event_id", F.col("posting_date").alias("day"))
    events = auths.unionByName(clearings, allowMissingColumns=True).where("event_id IS NOT NULL AND day IS NOT NULL")
    hold = F.when(F.col("held").isNotNull(), F.struct(F.col("day").alias("auth_date"), "held"))
    sessions = (
        events.withColumn("event_time", F.col("day").cast("timestamp"))
        .withWatermark("event_time", allowance)
        .groupBy(F.session_window("event_time", f"{days * 24 + 1} hours"), "event_id")
        .agg(F.max(hold).alias("hold"), F.collect_set(F.when(F.col("held").isNull(), F.col("day"))).alias("posted"))
    )
    auth_date = F.col("hold.auth_date")
    released = F.array_min(F.filter("posted", lambda day: day.between(F.date_sub(auth_date, 1), F.date_add(auth_date, days))))
    rows = sessions.where(F.col("hold").isNotNull()).select(
        "event_id", "hold.held.member_id", "hold.held.auth_amount", auth_date.alias("auth_date"),
        F.when(released.isNotNull(), "cleared").otherwise("expired").alias("outcome"),
        F.coalesce(released, F.date_add(auth_date, days)).alias("released_on"),
    )

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_id = epoch_batch_id(checkpoint, epoch_id)
        write_partitions(batch.withColumn("_batch_id", F.lit(batch_id)), target, "_batch_id", value=batch_id)

    return _start(rows.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)
