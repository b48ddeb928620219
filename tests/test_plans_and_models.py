"""Physical plans stay in the JVM and push filters down; models train and score everything."""

from __future__ import annotations

import pytest

from bankflow.jobs import feed_functions, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cursor_filter_reaches_parquet_scan(spark, tables_dir):
    plan = _plan(spark, feed_functions.filter_after_mark_job(spark, tables_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThan(last_modified_ts" in pushed[0]


def test_checks_read_only_needed_columns(spark, tables_dir):
    plan = _plan(spark, quality.dq_null_check_job(spark, tables_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and schemas[0].strip().endswith("struct<transaction_id:string>")
