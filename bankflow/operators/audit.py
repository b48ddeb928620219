"""Run audit: an append-only event table and row counts measured during writes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.sinks.tables import ensure_schema, table_exists

SUCCESS, FAILED = "SUCCESS", "FAILED"


class AuditTrail:
    """One event per run attempt in an append-only catalog table."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table
        if "." in table:
            ensure_schema(spark, table.rpartition(".")[0])
        if not table_exists(spark, table):
            spark.createDataFrame([], schemas.AUDIT_EVENT).write.saveAsTable(table)

    def events(self) -> DataFrame:
        return self.spark.table(self.table)

    def copy_from(self, events: DataFrame) -> None:
        events.select(*schemas.AUDIT_EVENT.fieldNames()).write.insertInto(self.table)

    def append(
        self,
        run_id: str,
        pipeline_id: str,
        batch_id: str,
        status: str,
        records_processed: int | None,
        ts: dt.datetime,
    ) -> None:
        row = (run_id, pipeline_id, batch_id, status, records_processed, ts)
        self.spark.createDataFrame([row], schemas.AUDIT_EVENT).write.insertInto(self.table)

    def succeeded(self, pipeline_id: str, batch_id: str) -> bool:
        """True when the batch already has a SUCCESS event (status compared trimmed, upper-case)."""
        ev = self.events().where(
            (F.col("pipeline_id") == pipeline_id)
            & (F.col("batch_id") == batch_id)
            & (F.upper(F.trim("status")) == SUCCESS)
        )
        return bool(ev.limit(1).count())


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], **extra) -> dict:
    """Run ``write`` on ``df`` and return metrics observed during that same write.

    ``rows`` is always measured; ``extra`` maps names to aggregate columns (for example the
    greatest cursor). No second pass over the data is needed.
    """
    obs = Observation("write_metrics")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in extra.items()])
    write(observed)
    return dict(obs.get)
