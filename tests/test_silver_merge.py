"""Merging transaction batches into the silver table."""

from __future__ import annotations

import datetime as dt

from bankflow import schemas
from bankflow.operators.silver import compact_silver, read_silver, silver_transactions, upsert_latest
from bankflow.session import unique_name


def versions(spark, *rows):
    columns = schemas.TRANSACTION.fieldNames()
    day = lambda n: n and dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    values = [{"transaction_id": key, "amount": amount, "last_modified_ts": day(n)} for key, amount, n in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in columns) for v in values], schemas.TRANSACTION)


def test_a_merge_writes_only_its_batch_and_repeats_change_nothing(spark):
    schema = unique_name("silver")
    table = f"{schema}.transactions"
    upsert_latest(spark, table, versions(spark, *[(f"t{i}", 1.0, 1) for i in range(50)]), "one")
    later = versions(spark, ("t1", 2.0, 2), ("t1", 3.0, 3), ("t2", 9.0, None), (None, 9.0, 3), ("new", 4.0, 1))
    upsert_latest(spark, table, later, "two")
    assert spark.table(table).where("_batch_id = 'two'").count() == 2
    merged = {r["transaction_id"]: r["amount"] for r in read_silver(spark, table).collect()}
    assert merged == {f"t{i}": 1.0 for i in range(50)} | {"t1": 3.0, "new": 4.0}
    upsert_latest(spark, table, later, "two")
    assert spark.table(table).count() == 52
    compact_silver(spark, table, f"{schema}.compact")
    assert spark.table(f"{schema}.compact").count() == 51
    assert {r["transaction_id"]: r["amount"] for r in read_silver(spark, f"{schema}.compact").collect()} == merged
