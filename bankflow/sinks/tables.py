"""Table and folder writers.

New tables take the session's default format (``spark.sql.sources.default``) unless one is given, live in a layer schema that is
created on demand, and refuse batches whose columns do not match them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.sources.files import DATE_FORMAT, ISO_TIMESTAMP_FORMAT, ISO_TIMESTAMP_NTZ_FORMAT


class SchemaMismatch(ValueError):
    """A batch's columns differ from its target table's."""


def ensure_schema(spark: SparkSession, schema_name: str) -> None:
    """Create the layer schema (database) if it does not exist; a catalog may stand before its name."""
    quoted = ".".join(f"`{part}`" for part in schema_name.split("."))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _default_format(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.sources.default", "parquet")


def _check_columns(spark: SparkSession, df: DataFrame, name: str) -> None:
    target = spark.table(name).schema
    have = [(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name.lower(), f.dataType.simpleString()) for f in target.fields]
    if sorted(have) != sorted(want):
        raise SchemaMismatch(f"batch columns {have} do not match table {name} columns {want}")


def save_table(
    df: DataFrame,
    name: str,
    *,
    mode: str = "append",
    partition_by: str | list[str] | None = None,
    fmt: str | None = None,
) -> None:
    """Save ``df`` to catalog table ``schema.table`` or ``catalog.schema.table`` with the given save mode.

    The schema is created if absent. Appending or overwriting a batch whose columns differ
    from an existing table's raises ``SchemaMismatch`` before anything is written.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_schema(spark, name.rpartition(".")[0])
    if table_exists(spark, name) and mode in ("append", "overwrite"):
        _check_columns(spark, df, name)
        df = df.select(*[f.name for f in spark.table(name).schema.fields])
    writer = df.write.format(fmt or _default_format(spark)).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.saveAsTable(name)


def write_partitions(df: DataFrame, name: str, partition_by: str, *, fmt: str | None = None, value: str | None = None) -> None:
    """Write ``df`` into ``name``, replacing only the partitions that ``df`` holds.

    With ``value``, all rows belong to that partition and exactly it is replaced, so a batch
    without rows leaves none behind.

    The table is created partitioned by ``partition_by`` on first use. Later writes use
    dynamic partition overwrite, so a retried batch replaces its own partition and leaves
    every other partition alone. The session setting is restored afterwards.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_schema(spark, name.rpartition(".")[0])
    if not table_exists(spark, name):
        spark.createDataFrame([], df.schema).write.format(fmt or _default_format(spark)).partitionBy(partition_by).saveAsTable(name)
    _check_columns(spark, df, name)
    ordered = df.select(*[f.name for f in spark.table(name).schema.fields])
    if value is not None:
        literal = value.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_by} = '{literal}') SELECT * FROM {{rows}}", rows=ordered.drop(partition_by))
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def write_jsonl(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write one JSON object per row that lists every column, with ``null`` for NULL.

    Timestamps are ISO-8601 with microseconds and offset, dates ``yyyy-MM-dd``. The default
    mode replaces whatever the folder held.
    """
    (
        df.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("timestampFormat", ISO_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", ISO_TIMESTAMP_NTZ_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .json(path)
    )


def insert_new(df: DataFrame, name: str, key: list[str]) -> None:
    """Add the rows of ``df`` whose ``key`` table ``name`` doesn't hold yet, so a repeated run adds nothing.

    Rows that the table holds stay as they are. Of rows in ``df`` with an equal key, one is added. Only the key columns of the table are read.
    """
    spark = df.sparkSession
    rows = df.dropDuplicates(key)
    if table_exists(spark, name):
        rows = rows.join(spark.table(name).select(*key), key, "left_anti")
    save_table(rows, name, mode="append")
