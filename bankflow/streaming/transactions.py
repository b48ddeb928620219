"""Streaming upsert of transaction files into the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankflow import schemas
from bankflow.operators.silver import upsert_latest
from bankflow.session import use_utc
from bankflow.streaming.cards import epoch_batch_id


def start_txn_silver_stream(
    spark: SparkSession,
    folder: str,
    silver_table: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of headed transaction CSV files into ``silver_table``.

    The merge keeps the latest version per transaction_id, so the arrival order of
    versions does not matter, and re-applying a replayed micro-batch changes nothing.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TRANSACTION).option("header", True).option("mode", "FAILFAST")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    reader = reader.option("escape", '"').option("enforceSchema", False).option("multiLine", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(folder)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(spark, silver_table, batch, epoch_batch_id(checkpoint, epoch_id))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
