"""Session conventions shared by every job.

All instants are handled in UTC, and every folder the library writes on its own account
(staged feeds, stream checkpoints, lineage cuts) lives under the shared checkpoint folder
that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so that dates and formatted times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``. When neither is
    set, a ``_checkpoints`` folder inside the session's warehouse (which every executor
    reaches, since managed tables live there) is set as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    """A name that no other run uses, for scratch tables, schemas and folders."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{unique_name(prefix)}"


def materialize(df, prefix: str):
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint root and read it back.

    This cuts lineage like ``checkpoint()``, and the re-read plan's size estimate comes
    from the written files, so estimates cannot compound across iterations. Returns the
    re-read frame and its folder.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, prefix)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_own_folder(spark, path: str) -> None:
    """Delete a folder this run created with ``materialize``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
