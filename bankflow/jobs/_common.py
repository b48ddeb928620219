"""Shared helpers for jobs: reading landing tables in a UTC session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bankflow.session import use_utc
from bankflow.sources.tables import read_table

# Fixed run parameters of the ready-made jobs, so repeated runs give the same rows.
RUN_CLOCK = dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
RUN_ID = "run-00000000-0000-0000-0000-000000000001"
BATCH_ID = "batch-20260102030405"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)
