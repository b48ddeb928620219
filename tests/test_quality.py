"""Checks, marks and audit on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from bankflow.operators.marks import MarkStore, filter_after_mark, filter_missing_cursor, lookup_marks, max_cursor
from bankflow.operators.quality import (
    NullCheck,
    RangeCheck,
    UniquenessCheck,
    check_results,
    null_check,
    profile_columns,
    range_check,
    schema_drift,
    uniqueness_check,
)
from bankflow.session import unique_name

UTC = dt.timezone.utc


def _vals(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def _row(df):
    r = df.first()
    return r["passed"], r["violations"], r["details"]


def test_null_check(spark):
    assert _row(null_check(_vals(spark, [None, 40, None, None, 7], "int"), "v")) == (False, 3, "v: 3 null(s)")
    assert _row(null_check(_vals(spark, ["", "a"]), "v")) == (True, 0, "v: 0 null(s)")


def test_uniqueness_check_counts_null_as_value(spark):
    assert _row(uniqueness_check(_vals(spark, ["M7", "M9", "M7", "M8", "M9"]), "v"))[:2] == (False, 2)
    assert _row(uniqueness_check(_vals(spark, ["1", None, None]), "v")) == (False, 1, "v: 1 duplicate(s)")
    assert _row(uniqueness_check(_vals(spark, ["a", "A", "a "]), "v"))[:2] == (True, 0)


def test_range_check_inclusive_and_skips_null_nan(spark):
    assert _row(range_check(_vals(spark, [-0.01, 99.5, 250000.0, 250000.01], "double"), "v", 0, 250000))[:2] == (False, 2)
    ok = range_check(_vals(spark, [0.0, 10.0, None, float("nan")], "double"), "v", 0, 10)
    assert _row(ok) == (True, 0, "v: 0 out-of-range value(s)")


def test_checks_pass_on_empty_input(spark):
    empty = spark.createDataFrame([], "v double")
    res = check_results(empty, [NullCheck("v"), UniquenessCheck("v"), RangeCheck("v", 0, 1)])
    assert [tuple(r) for r in res.select("passed", "violations").collect()] == [(True, 0)] * 3


def test_filter_missing_cursor_text_and_timestamp(spark):
    text = _vals(spark, ["2025-01-01", "", "  ", None, "x"])
    assert [r[0] for r in filter_missing_cursor(text, "v").collect()] == ["2025-01-01", "x"]
    ts = spark.createDataFrame([(dt.datetime(2025, 1, 1, tzinfo=UTC),), (None,)], "v timestamp")
    assert filter_missing_cursor(ts, "v").count() == 1


def test_filter_after_mark_is_strict_and_offset_free(spark):
    mark = dt.datetime(2025, 12, 15, tzinfo=UTC)
    rows = [(mark - dt.timedelta(microseconds=1),), (mark,), (mark + dt.timedelta(microseconds=1),), (None,)]
    df = spark.createDataFrame(rows, "v timestamp")
    for text in ("2025-12-15T05:00:00+05:00", "2025-12-15T00:00:00Z", "2025-12-15T00:00:00"):
        got = [r[0] for r in filter_after_mark(df, "v", text).collect()]
        assert got == [mark.replace(tzinfo=None) + dt.timedelta(microseconds=1)]


def test_max_cursor_compares_instants(spark):
    # 10:00+05:00 is 05:00 UTC, earlier than 06:00 UTC although its text sorts later.
    rows = [(dt.datetime(2025, 1, 1, 5, tzinfo=UTC),), (dt.datetime(2025, 1, 1, 6, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "v timestamp")
    r = max_cursor(df, "v", "1970-01-01T00:00:00Z").first()
    assert r["next_mark"] == dt.datetime(2025, 1, 1, 6) and r["rows_after_mark"] == 2
    r = max_cursor(df, "v", "2025-01-01T10:00:00+05:00").first()
    assert r["next_mark"] == dt.datetime(2025, 1, 1, 6) and r["rows_after_mark"] == 1
    r = max_cursor(df, "v", "2030-01-01T00:00:00Z").first()
    assert r["next_mark"] == dt.datetime(2030, 1, 1) and r["rows_after_mark"] == 0


def test_mark_store_default_set_get_and_rewind(spark):
    store = MarkStore(spark, f"{unique_name('ops')}.marks")
    assert store.get("p") == "1970-01-01T00:00:00Z"
    store.set("p", "2025-12-31T23:59:59Z", "b1")
    assert store.get("p") == "2025-12-31T23:59:59Z"
    store.set("p", "2026-01-01T05:00:00+05:00", "b2")
    assert store.get("p") == "2026-01-01T00:00:00Z"
    looked = {r["pipeline_id"]: tuple(r)[1:3] for r in lookup_marks(store.log(), ["p", "q"]).collect()}
    assert looked == {"p": ("2026-01-01T00:00:00Z", True), "q": ("1970-01-01T00:00:00Z", False)}


def test_schema_drift(spark):
    target = spark.createDataFrame([], "a string, b double, c timestamp").schema
    batch = spark.createDataFrame([], "A string, b string, d int").schema
    got = {r["column_name"].lower(): r["change"] for r in schema_drift(spark, target, batch).collect()}
    assert got == {"a": "same", "b": "retyped", "c": "missing", "d": "added"}


def test_union_by_name_rejects_type_conflict(spark):
    from bankflow.operators.lineage import union_by_name

    a = spark.createDataFrame([("1",)], "x string")
    b = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(TypeError):
        union_by_name(a, b)
    c = spark.createDataFrame([("2", 3.0)], "x string, y double")
    out = union_by_name(a, c)
    assert out.columns == ["x", "y"] and out.count() == 2
    assert out.where(F.col("y").isNull()).count() == 1


def test_flatten_array_skips_null_and_empty(spark):
    from bankflow.operators.lineage import flatten_array

    df = spark.createDataFrame(
        [("a", [("1", "t")]), ("b", []), ("c", None), ("d", [("2", None), ("3", "u")])],
        "f string, arr array<struct<id:string,title:string>>",
    )
    got = sorted(tuple(r) for r in flatten_array(df, "arr", keep=["f"]).collect())
    assert got == [("a", "1", "t"), ("d", "2", None), ("d", "3", "u")]


def test_stamp_lineage_replaces_existing_columns(spark):
    from bankflow.operators.lineage import stamp_lineage

    df = spark.createDataFrame([("x", "old")], "a string, _batch_id string")
    clock = dt.datetime(2026, 1, 1, tzinfo=UTC)
    out = stamp_lineage(df, "src", "batch-1", clock)
    assert out.columns == ["a", "_ingestion_timestamp", "_source_system", "_batch_id"]
    assert tuple(out.first()) == ("x", dt.datetime(2026, 1, 1), "src", "batch-1")


def test_committed_rows_keep_only_matching_success_batches(spark):
    from bankflow.operators.ops_reports import batch_lineage, committed_rows

    bronze = spark.createDataFrame([("a", "B1"), ("b", "B1"), ("c", "B2"), ("d", "B3")], "v string, _batch_id string")
    ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
    events = spark.createDataFrame(
        [("r1", "p", "B1", "SUCCESS", 2, ts), ("r1", "p", "B1", "SUCCESS", 2, ts), ("r2", "p", "B2", " success", 5, ts),
         ("r3", "p", "B3", "FAILED", None, ts)],
        "run_id string, pipeline_id string, batch_id string, status string, records_processed bigint, ts timestamp",
    )
    report = {r["batch_id"]: (r["row_count"], r["audited_rows"], r["committed"]) for r in batch_lineage(bronze, events).collect()}
    assert report == {"B1": (2, 2, True), "B2": (1, 5, False), "B3": (1, None, False)}
    assert sorted(r["v"] for r in committed_rows(bronze, events).collect()) == ["a", "b"]


def test_drifted_batches_are_refused():
    from bankflow.operators.quality import SchemaDrift, refuse_drift

    target = T.StructType().add("id", "string").add("amount", "double")
    refuse_drift(target, T.StructType().add("ID", "string"))
    for batch in (T.StructType().add("extra", "string"), T.StructType().add("id", "long")):
        with pytest.raises(SchemaDrift):
            refuse_drift(target, batch)


def test_profile_writes_numbers_out(spark):
    for values, low, high in (([0.0005, 12345678.0], "0.0005", "12345678.0"), ([-98765432.25, 7.5], "-98765432.25", "7.5"), ([1e300, float("nan")], "1.0E300", "1.0E300")):
        row = profile_columns(_vals(spark, values, "double")).first()
        assert (row["min_value"], row["max_value"]) == (low, high)


def test_committed_rows_are_not_shuffled_by_batch(spark):
    from bankflow import schemas
    from bankflow.operators.ops_reports import committed_rows

    bronze = spark.createDataFrame([("a", "B1"), ("b", "B1"), ("c", "B2")], "v string, _batch_id string")
    events = spark.createDataFrame([("r1", "p", "B1", "SUCCESS", 2, dt.datetime(2026, 1, 2))], schemas.AUDIT_EVENT)
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        rows = committed_rows(bronze, events, "p")
        assert "BroadcastHashJoin" in spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "simple")
        assert sorted(r["v"] for r in rows.collect()) == ["a", "b"]
    finally:
        spark.conf.set(key, previous)
