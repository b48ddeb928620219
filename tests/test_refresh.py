"""Refreshes and repairs on made-up transactions, compared with a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from bankflow.plans.refresh import _rows_changed


def _row(txn, member, day, kind, amount, changed, country="US"):
    return f"{txn},ACCT-{member}-{txn[-1:]},{member},2025-11-{day:02d}T10:00:00Z,{kind},{amount},USD,memo,ONLINE,{country},2025-12-{changed:02d}T00:00:00Z"


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    b = b.select(a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_rows_count_copies_and_nulls(spark):
    rows = lambda *values: spark.createDataFrame(values, "a string, b string, n int")
    held = rows(("x", None, 1), ("y", "y", 2), ("y", "y", 2))
    assert _rows_changed(held, held) == 0
    assert _rows_changed(rows((None, "x", 1), ("y", "y", 2)), held) == 1
    assert _rows_changed(rows(*[("y", "y", 2)] * 4), held) == 2
    assert _rows_changed(held.limit(0), held) == 0
