"""Alerts, risk profiles, member history and table comparison against SQL over the landing tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from bankflow.operators import alerts
from bankflow.operators.compare import compare_tables
from bankflow.operators.history import member_history, versioned_fact
from bankflow.session import unique_name
from bankflow.sinks.tables import insert_new


def test_repeated_inserts_add_nothing(spark):
    target = f"{unique_name('gold')}.alerts"
    rows = spark.createDataFrame([("a", "1", 5), ("a", "1", 5), ("b", "1", 6)], "alert_type string, event_id string, n int")
    insert_new(rows, target, alerts.ALERT_KEY)
    insert_new(rows.unionByName(spark.createDataFrame([("b", "2", 7)], rows.schema)).withColumn("n", F.col("n") + 1), target, alerts.ALERT_KEY)
    assert sorted(map(tuple, spark.table(target).collect())) == [("a", "1", 5), ("b", "1", 6), ("b", "2", 8)]


def test_history_joins_never_broadcast(spark):
    day = dt.date(2025, 11, 3)
    days = spark.createDataFrame([("M1", day, 1, 0, "US", 1)], "member_id string, day date, account_count long, card_count long, home_country string, version_number int")
    clean = spark.createDataFrame(
        [("T1", day, "M1", "A1", "DEBIT", "ATM", "US", 5)],
        "transaction_id string, transaction_date date, member_id string, account_id string, transaction_type string, channel string, country_code string, amount long",
    )
    for rows in (member_history(days, clean), versioned_fact(clean, days)):
        assert "Broadcast" not in spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "simple")
        assert rows.count() == 1


def test_equal_copies_and_swapped_copies(spark):
    schema = "id long, a double, b string"
    left = spark.createDataFrame([(1, float("nan"), None), (2, 1.0, "x"), (3, 2.0, "Y"), (4, None, "")], schema)
    right = spark.createDataFrame([(1, float("nan"), None), (3, 2.0, "y"), (4, None, None), (5, None, None)], schema)
    rows = lambda l, r: sorted((x.id, x.difference, x.changed_columns) for x in compare_tables(l, r, "id", buckets=3).collect())
    assert rows(left, left.repartition(7)) == []
    assert rows(left, right) == [(2, "left_only", None), (3, "changed", ["b"]), (4, "changed", ["b"]), (5, "right_only", None)]
    swap = {"left_only": "right_only", "right_only": "left_only", "changed": "changed"}
    assert rows(right, left) == [(i, swap[d], c) for i, d, c in rows(left, right)]
