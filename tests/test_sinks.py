"""Table and folder writers on small rows built here."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest

from bankflow.session import unique_name
from bankflow.sinks.tables import SchemaMismatch, save_table, write_jsonl, write_partitions

UTC = dt.timezone.utc


def test_append_then_overwrite(spark):
    name = f"{unique_name('layer')}.t"
    a = spark.createDataFrame([("1", 1.0), ("2", None)], "id string, v double")
    b = spark.createDataFrame([("3", 3.0)], "id string, v double")
    save_table(a, name, mode="append")
    save_table(b, name, mode="append")
    assert sorted(r["id"] for r in spark.table(name).collect()) == ["1", "2", "3"]
    save_table(a, name, mode="overwrite")
    save_table(b, name, mode="overwrite")
    assert [r["id"] for r in spark.table(name).collect()] == ["3"]


def test_extra_or_retyped_column_fails_without_change(spark):
    name = f"{unique_name('layer')}.t"
    save_table(spark.createDataFrame([("1", 1.0)], "id string, v double"), name)
    with pytest.raises(SchemaMismatch):
        save_table(spark.createDataFrame([("2", 2.0, "x")], "id string, v double, extra string"), name)
    with pytest.raises(SchemaMismatch):
        save_table(spark.createDataFrame([("2", "2")], "id string, v string"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("1", 1.0)]


def test_partition_overwrite_replaces_only_written_partitions(spark):
    name = f"{unique_name('layer')}.t"
    df = spark.createDataFrame([("a", "B1"), ("b", "B2"), ("c", "B2")], "v string, _batch_id string")
    write_partitions(df.where("_batch_id = 'B1'"), name, "_batch_id")
    write_partitions(df.where("_batch_id = 'B2'"), name, "_batch_id")
    write_partitions(df.where("_batch_id = 'B2' AND v = 'c'"), name, "_batch_id")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("a", "B1"), ("c", "B2")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"


def test_jsonl_keeps_explicit_nulls_and_microseconds(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="jsonl-"), "out")
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 6, tzinfo=UTC)
    df = spark.createDataFrame([("1", None, ts, dt.date(2026, 1, 2))], "id string, v double, t timestamp, d date")
    write_jsonl(df, folder)
    write_jsonl(df, folder)
    lines = [json.loads(x) for f in glob.glob(os.path.join(folder, "part-*")) for x in open(f) if x.strip()]
    assert lines == [{"id": "1", "v": None, "t": "2026-01-02T03:04:05.000006Z", "d": "2026-01-02"}]


def test_a_batch_without_rows_clears_its_partition(spark):
    name = f"{unique_name('sinks')}.parts"
    df = spark.createDataFrame([("a", "it's 1"), ("b", "2")], "v string, _batch_id string")
    write_partitions(df.where("v = 'a'"), name, "_batch_id", value="it's 1")
    write_partitions(df.where("v = 'b'"), name, "_batch_id", value="2")
    write_partitions(df.limit(0), name, "_batch_id", value="it's 1")
    assert [tuple(r) for r in spark.table(name).collect()] == [("b", "2")]


def test_table_name_with_catalog(spark):
    name = f"spark_catalog.{unique_name('layer')}.t"
    save_table(spark.createDataFrame([(1,)], "a int"), name)
    write_partitions(spark.createDataFrame([(1, "x")], "a int, p string"), f"{name}_parts", "p", value="x")
    assert spark.table(name).count() == spark.table(f"{name}_parts").count() == 1
