"""Landing tables stored as one Parquet dataset per feed under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``).

    Parquet keeps column pruning and filter pushdown, so jobs only pay for what they use.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
