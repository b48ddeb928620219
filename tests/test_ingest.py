"""Bronze loads end to end on small feed files written by the tests.

The feed rows below are made up for the tests; ids, card numbers and names are not real.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.plans import ingest as plans
from bankflow.session import unique_name
from bankflow.sources import read_csv_raw, read_csv_typed, read_json_documents, read_jsonl

UTC = dt.timezone.utc
CLOCK = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
HEADER = ",".join(schemas.TRANSACTION.fieldNames())

# Made-up transactions: a blank id, a NaN amount, padded text, non-ASCII, a repeated id
# with a later cursor, and one row with no cursor.
TXN_ROWS = [
    "TXN000000000001,ACCT000000000001,MEM0000000001,2025-11-01T00:00:00.000000Z,DEBIT,10.5,USD,DEBIT transaction ,ONLINE,US,2025-11-01T00:10:00.000000Z",
    ",ACCT000000000002,MEM0000000002,2025-11-02T00:00:00.000000Z, atm,NaN,usd,Café memo,ATM, us,2025-11-02T00:00:00.000001Z",
    "TXN000000000003,ACCT000000000003,MEM0000000003,2025-12-05T00:00:00.000000+05:00,WIRE,250000,CAD,WIRE transaction,BRANCH,CA,2025-12-05T00:00:00.000000+05:00",
    "TXN000000000001,ACCT000000000001,MEM0000000001,2025-11-01T00:00:00.000000Z,DEBIT,11.5,USD,DEBIT transaction ADJ,ONLINE,US,2025-12-10T00:00:00.000000Z",
    "TXN000000000004,ACCT000000000004,MEM0000000004,2025-12-06T00:00:00.000000Z,ACH,1,,ACH transaction,,MX,",
]
CUTOFF = dt.datetime(2025, 12, 1, tzinfo=UTC)


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


@pytest.fixture()
def feed_root():
    return tempfile.mkdtemp(prefix="feeds-")


def test_typed_csv_keeps_text_nan_and_micros(spark, feed_root):
    folder = _write(os.path.join(feed_root, "t"), "a.csv", [HEADER] + TXN_ROWS)
    rows = read_csv_typed(spark, folder, schemas.TRANSACTION).collect()
    assert len(rows) == 5
    blank = [r for r in rows if r["transaction_id"] is None][0]
    assert blank["transaction_type"] == " atm" and blank["country_code"] == " us"
    assert blank["description"] == "Café memo" and blank["amount"] != blank["amount"]
    assert blank["last_modified_ts"] == dt.datetime(2025, 11, 2, 0, 0, 0, 1)
    wire = [r for r in rows if r["transaction_type"] == "WIRE"][0]
    assert wire["transaction_timestamp"] == dt.datetime(2025, 12, 4, 19, 0)
    assert [r for r in rows if r["transaction_type"] == "DEBIT"][0]["description"].endswith(" ")


def test_reordered_header_fails(spark, feed_root):
    names = schemas.TRANSACTION.fieldNames()
    swapped = ",".join([names[1], names[0]] + names[2:])
    folder = _write(os.path.join(feed_root, "bad"), "a.csv", [swapped] + TXN_ROWS[:1])
    with pytest.raises(Exception):
        read_csv_typed(spark, folder, schemas.TRANSACTION).collect()


def _incremental_feeds(feed_root):
    early = [r for r in TXN_ROWS if r.split(",")[-1] and r.split(",")[-1] <= "2025-12-01"]
    first = _write(os.path.join(feed_root, "run1"), "a.csv", [HEADER] + early)
    whole = _write(os.path.join(feed_root, "run2"), "a.csv", [HEADER] + TXN_ROWS)
    return first, whole


def test_incremental_loads_each_row_once(spark, feed_root):
    first, whole = _incremental_feeds(feed_root)
    ops = plans.OpsTables(spark, unique_name("ops"))
    target = f"{unique_name('bronze')}.txn"
    r1 = plans.run_transactions_incremental(spark, first, target, ops, plans.RunSettings("B1", CLOCK))
    r2 = plans.run_transactions_incremental(spark, whole, target, ops, plans.RunSettings("B2", CLOCK))
    r3 = plans.run_transactions_incremental(spark, whole, target, ops, plans.RunSettings("B3", CLOCK))
    again = plans.run_transactions_incremental(spark, whole, target, ops, plans.RunSettings("B2", CLOCK))
    assert (r1.records_processed, r2.records_processed, r3.records_processed) == (2, 2, 0)
    assert again.skipped
    out = spark.table(target)
    assert out.count() == 4
    assert out.where(F.col("last_modified_ts").isNull()).count() == 0
    per_batch = {r["_batch_id"]: r["count"] for r in out.groupBy("_batch_id").count().collect()}
    assert per_batch == {"B1": 2, "B2": 2}
    assert ops.marks.get("core_txn") == "2025-12-10T00:00:00Z"
    checks = spark.table(ops.check_results).where(F.col("batch_id") == "B1").collect()
    assert {(r["check_name"], r["violations"]) for r in checks} == {("null_check", 1), ("uniqueness_check", 0)}
    events = ops.audit.events().collect()
    assert sorted((e["batch_id"], e["status"], e["records_processed"]) for e in events) == [
        ("B1", "SUCCESS", 2), ("B2", "SUCCESS", 2), ("B3", "SUCCESS", 0)
    ]


@pytest.mark.parametrize("stop_at", ["written", "checked", "marked"])
def test_stopped_run_retried_with_same_batch_gives_rows_once(spark, feed_root, stop_at):
    first, whole = _incremental_feeds(feed_root)
    ops = plans.OpsTables(spark, unique_name("ops"))
    target = f"{unique_name('bronze')}.txn"
    plans.run_transactions_incremental(spark, first, target, ops, plans.RunSettings("B1", CLOCK))

    def stop(stage):
        if stage == stop_at:
            raise plans.StopRun("stop")

    with pytest.raises(plans.StopRun):
        plans.run_transactions_incremental(spark, whole, target, ops, plans.RunSettings("B2", CLOCK), on_stage=stop)
    retried = plans.run_transactions_incremental(spark, whole, target, ops, plans.RunSettings("B2", CLOCK))
    assert retried.records_processed == 2
    out = spark.table(target)
    assert out.count() == 4 and out.where(F.col("_batch_id") == "B2").count() == 2
    assert ops.marks.get("core_txn") == "2025-12-10T00:00:00Z"
    assert ops.marks.log().where(F.col("batch_id") == "B2").count() == 1
    events = ops.audit.events().where(F.col("batch_id") == "B2").collect()
    assert sorted((e["status"], e["records_processed"]) for e in events) == [("FAILED", None), ("SUCCESS", 2)]


# Made-up authorisations: a sparse record, a grouped and a short card number, a bad time,
# a redelivery and blank lines.
AUTH_LINES = [
    '{"event_id":"AUTH1","card_number":"4000000000001234","member_id":"MEM1","merchant_id":"M1","mcc":"0742","auth_amount":1.5,"auth_ts":"2025-11-01T10:00:00+05:00","is_card_present":true}',
    '{"event_id":"AUTH2","card_number":"","member_id":"MEM2"}',
    "",
    '{"event_id":"AUTH3","card_number":"4000 0000 0000 9876","member_id":null,"auth_ts":"11/01/2025 10:00"}',
    '{"event_id":"AUTH4","card_number":"12","auth_ts":"2025-11-01T00:00:00"}',
    '{"event_id":"AUTH1","card_number":"4000000000001234","member_id":"MEM1","merchant_id":"M1","mcc":"0742","auth_amount":1.5,"auth_ts":"2025-11-01T10:00:00+05:00","is_card_present":true}',
    "",
]
CLEARING_LINES = [
    ",".join(schemas.CARD_CLEARING.fieldNames()),
    "CLR1,AUTH1,MEM1,1.5,USD,2025-11-02,M1,US",
    "CLR2,,MEM9,-3.25,,2025-11-03,M2,",
]


def _card_feeds(feed_root):
    _write(os.path.join(feed_root, "card_auth"), "a.jsonl", AUTH_LINES)
    _write(os.path.join(feed_root, "card_clearing"), "a.csv", CLEARING_LINES)
    return feed_root


def test_jsonl_reads_sparse_records_and_skips_blank_lines(spark, feed_root):
    _card_feeds(feed_root)
    rows = read_jsonl(spark, os.path.join(feed_root, "card_auth"), schemas.CARD_AUTH).collect()
    assert len(rows) == 5
    assert rows[0]["mcc"] == "0742" and rows[1]["merchant_id"] is None


def test_jsonl_bad_line_fails_by_default(spark, feed_root):
    folder = _write(os.path.join(feed_root, "broken"), "a.jsonl", ['{"event_id":"A"}', "{not json"])
    with pytest.raises(Exception):
        read_jsonl(spark, folder, schemas.CARD_AUTH).collect()
    permissive = read_jsonl(spark, folder, schemas.CARD_AUTH, mode="PERMISSIVE").collect()
    assert len(permissive) == 2


def test_cards_load_stacks_without_joining(spark, feed_root):
    root = _card_feeds(feed_root)
    ops = plans.OpsTables(spark, unique_name("ops"))
    target = f"{unique_name('bronze')}.cards"
    res = plans.run_cards(spark, root, target, ops, plans.RunSettings("B1", CLOCK))
    assert res.records_processed == 7
    out = spark.table(target)
    assert out.columns == [f.name for f in schemas.CARD_BRONZE.fields]
    last4 = {r["event_id"]: r["card_number_last4"] for r in out.where(F.col("clearing_id").isNull()).collect()}
    assert last4 == {"AUTH1": "1234", "AUTH2": None, "AUTH3": "9876", "AUTH4": "12"}
    times = {r["event_id"]: r["auth_ts"] for r in out.where(F.col("clearing_id").isNull()).collect()}
    assert times["AUTH1"] == dt.datetime(2025, 11, 1, 5) and times["AUTH3"] is None
    assert times["AUTH4"] == dt.datetime(2025, 11, 1)
    assert spark.table(ops.quarantine("cards")).select("event_id").collect()[0][0] == "AUTH3"
    null_members = spark.table(ops.check_results).first()
    assert null_members["check_name"] == "null_check" and null_members["violations"] == 2


def test_compliance_load_flattens_and_normalises(spark, feed_root):
    _write(os.path.join(feed_root, "watchlist"), "a.csv", [
        ",".join(schemas.WATCHLIST.fieldNames()), "SL1, \tAcme  Trading ,,IR,PRIMARY,2020-01-01", "SL2,,,KP,,",
    ])
    _write(os.path.join(feed_root, "blocked"), "a.csv", [
        ",".join(schemas.BLOCKED.fieldNames()), "BLK1,acme trading ,FRAUD_CONFIRMED,active ",
    ])
    docs = os.path.join(feed_root, "advisories", "2025")
    os.makedirs(docs)
    for name, doc in {
        "a.json": {"generated_at": "2025-09-02T09:42:35.504445+00:00",
                   "advisories": [{"advisory_id": "ADV-1", "title": "  Advisory one"}, {"advisory_id": "ADV-2"}]},
        "b.json": {"advisories": []},
        "c.json": {"generated_at": "2025-09-03T00:00:00Z"},
    }.items():
        with open(os.path.join(docs, name), "w") as fh:
            json.dump(doc, fh, indent=2)
    read = read_json_documents(spark, os.path.join(feed_root, "advisories"), schemas.ADVISORY_DOCUMENT)
    assert sorted(r["source_file"] for r in read.collect()) == ["2025/a.json", "2025/b.json", "2025/c.json"]
    ops = plans.OpsTables(spark, unique_name("ops"))
    target = f"{unique_name('bronze')}.compliance"
    res = plans.run_compliance(spark, feed_root, target, ops, plans.RunSettings("B1", CLOCK))
    assert res.records_processed == 5
    names = sorted((r["name_normalized"] or "") for r in spark.table(target).collect())
    assert names == ["", "", "ACME  TRADING", "ACME TRADING", "ADVISORY ONE"]


def test_unknown_pipeline_name_is_rejected(spark, feed_root):
    with pytest.raises(ValueError):
        plans.run_one(spark, "payments", feed_root, unique_name("bronze"))


def test_failing_checks_can_stop_the_run(spark, feed_root):
    first, _ = _incremental_feeds(feed_root)
    ops = plans.OpsTables(spark, unique_name("ops"))
    target = f"{unique_name('bronze')}.txn"
    with pytest.raises(ValueError):
        plans.run_transactions_incremental(
            spark, first, target, ops, plans.RunSettings("B1", CLOCK), fail_on_checks=True
        )
    events = ops.audit.events().collect()
    assert [(e["status"], e["records_processed"]) for e in events] == [("FAILED", None)]
    assert ops.marks.get("core_txn") == "1970-01-01T00:00:00Z"


def test_csv_inference_reads_types_but_loses_leading_zeros(spark, feed_root):
    folder = _write(os.path.join(feed_root, "inf"), "a.csv", ["id,mcc,amount,ts", "A1,0742,1.5,2025-11-01T00:00:00Z"])
    df = read_csv_typed(spark, folder)
    types = dict(df.dtypes)
    assert types["amount"] == "double" and types["ts"] == "timestamp" and types["mcc"] == "int"
    assert df.first()["mcc"] == 742
    raw = read_csv_raw(spark, folder)
    assert raw.first()["mcc"] == "0742"


def _six_feeds(root: str) -> str:
    """All feeds under ``root``, with a line break inside a quoted memo."""
    broken = TXN_ROWS[0].replace("DEBIT transaction ", '"two ""quoted""\nlines"').replace("TXN000000000001", "TXN000000000009")
    _write(os.path.join(root, "transactions"), "a.csv", [HEADER, *TXN_ROWS, broken])
    _write(os.path.join(root, "card_auth"), "a.json", [json.dumps({"event_id": "AUTH1", "auth_ts": "2025-11-01T00:00:00Z"})])
    _write(os.path.join(root, "card_clearing"), "a.csv", [",".join(schemas.CARD_CLEARING.fieldNames()), "CLR1,AUTH1,MEM1,5,USD,2025-11-02,M1,US"])
    _write(os.path.join(root, "watchlist"), "a.csv", [",".join(schemas.WATCHLIST.fieldNames()), "SL1,Made Up,,US,PRIMARY,2020-01-01"])
    _write(os.path.join(root, "blocked"), "a.csv", [",".join(schemas.BLOCKED.fieldNames()), "BLK1,Made Up Too,FRAUD_CONFIRMED,ACTIVE"])
    _write(os.path.join(root, "advisories"), "a.json", [json.dumps({"generated_at": "2025-11-01T00:00:00Z", "advisories": [{"advisory_id": "A1", "title": "Made up"}]})])
    return root


def test_line_breaks_in_quoted_fields_survive_readers_and_loads(spark, feed_root):
    root = _six_feeds(feed_root)
    path, memo = plans.feed_path(root, "transactions"), 'two "quoted"\nlines'
    for rows in (read_csv_typed(spark, path, schemas.TRANSACTION), read_csv_raw(spark, path)):
        assert rows.count() == 6 and rows.where(F.col("description") == memo).count() == 1
    schema = unique_name("bronze")
    plans.run_one(spark, "core_txn", root, schema)
    assert spark.table(f"{schema}.txn_core_raw").where(F.col("description") == memo).count() == 1


def test_single_loads_share_marks_with_common_ones(spark, feed_root):
    root, schema = _six_feeds(feed_root), unique_name("loads")
    domains = {name: f"{schema}_{name}" for name in plans.PIPELINES}
    plans.run_all(spark, root, schema, plans.RunSettings(clock=CLOCK), domains)
    result = plans.run_one(spark, "core_txn", root, schema, plans.RunSettings("own", CLOCK), domains).collect()
    target = f"{schema}_core_txn.txn_core_raw"
    assert [tuple(r) for r in result] == [("core_txn", 0, target, "own")]
    assert spark.table(target).count() == 5
    (cards,) = plans.run_one(spark, "cards", root, schema, plans.RunSettings(clock=CLOCK), domains).collect()
    written = spark.table(cards.target).where(F.col("_batch_id") == cards.batch_id)
    assert (cards.records_processed, written.count(), spark.table(cards.target).count()) == (2, 2, 4)
    assert spark.table(f"{schema}_compliance.ofac_watchlist_raw").count() == 3


def test_failed_task_of_the_chain_is_retried_without_repeating_rows(spark, feed_root):
    root, schema, reached = _six_feeds(feed_root), unique_name("chain"), []

    def fail_twice(name, stage):
        reached.append((name, stage))
        if name == "cards" and stage == "written" and reached.count((name, stage)) < 3:
            raise plans.StopRun("made up for the test")

    summary = plans.run_chain(spark, root, schema, CLOCK, wait_seconds=0, on_stage=fail_twice).collect()
    assert [(r.pipeline_id, r.records_processed) for r in summary] == [("core_txn", 5), ("cards", 2), ("compliance", 3)]
    assert len({r.batch_id for r in summary}) == 3
    assert spark.table(f"{schema}.card_auth_raw").count() == 2
    events = spark.table(f"{schema}_ops.audit_events").groupBy("pipeline_id", "status").count().collect()
    assert sorted(map(tuple, events)) == [("cards", "FAILED", 2), ("cards", "SUCCESS", 1), ("compliance", "SUCCESS", 1), ("core_txn", "SUCCESS", 1)]

    def always_fail(name, stage):
        raise plans.StopRun("made up for the test")

    with pytest.raises(RuntimeError, match="core_txn failed 2 times"):
        plans.run_chain(spark, root, unique_name("chain"), CLOCK, retries=1, wait_seconds=0, on_stage=always_fail)
