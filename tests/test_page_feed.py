"""Paged balance feed and card sessions on made-up records, with stops at awkward moments."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from bankflow.plans import balances
from bankflow.plans.ingest import OpsTables
from bankflow.session import unique_name
from bankflow.sources.pages import PageReader, page_name
from bankflow.streaming.sessions import start_card_sessions


def _page(folder, number, ids):
    rows = [{"snapshot_id": i, "account_id": f"A{i}" if i % 5 else None, "balance_date": "2025-11-02", "balance": "NaN" if i % 7 == 0 else i / 3} for i in ids]
    (folder / page_name(number)).write_text("\n".join(json.dumps(r) for r in rows) + "\n\n")


def test_pages_land_once_whatever_stops(spark, tmp_path, monkeypatch):
    feed, schema = tmp_path / "feed", unique_name("bronze")
    target, ops, ckpt = f"{schema}.balances", OpsTables(spark, f"{schema}_ops"), str(tmp_path / "ckpt")
    feed.mkdir()
    stored = lambda: sorted(r.snapshot_id for r in spark.table(target).collect())
    assert balances.load_balances(spark, str(feed), target, ops) == 0
    for number in range(3):
        _page(feed, number, range(number * 10, number * 10 + 10))
    assert balances.load_balances(spark, str(feed), target, ops, pages_per_task=2) == 30
    assert balances.load_balances(spark, str(feed), target, ops) == 0

    # The stream stops after its data is written and before the position is stored.
    _page(feed, 3, range(30, 40))
    with monkeypatch.context() as stop:
        stop.setattr(ops.marks, "set_text", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(StreamingQueryException):
            balances.start_balance_stream(spark, str(feed), target, ops, ckpt).awaitTermination()
    assert stored() == list(range(40))
    _page(feed, 4, range(40, 45))
    for _ in range(2):
        balances.start_balance_stream(spark, str(feed), target, ops, ckpt, pages_per_task=1).awaitTermination()
    assert stored() == list(range(45))

    # A load in one pass takes over, and the stream doesn't repeat what it added.
    _page(feed, 5, range(45, 50))
    assert balances.load_balances(spark, str(feed), target, ops) == 5
    balances.start_balance_stream(spark, str(feed), target, ops, ckpt).awaitTermination()
    assert stored() == list(range(50))
    rows = {r.snapshot_id: r for r in spark.table(target).collect()}
    assert rows[7].balance != rows[7].balance and rows[10].account_id is None and rows[11].balance == 11 / 3
    checks = spark.table(ops.check_results).where("records_processed = 30").collect()
    assert [(c.field_name, c.violations) for c in checks] == [("account_id", 6)]
    assert {(r.status, r.records_processed) for r in ops.audit.events().collect()} >= {("SUCCESS", 30), ("FAILED", None), ("SUCCESS", 5)}


def test_long_feeds_are_read_by_few_tasks(tmp_path):
    _page(tmp_path, 9_999, [1])
    parts = PageReader({"path": str(tmp_path)}).partitions()
    assert [part.first for part in parts[1:]] == [part.end for part in parts[:-1]]
    assert (parts[0].first, parts[-1].end) == (0, 10_000) and len(parts) < 100


def test_sessions_of_shuffled_records(spark, tmp_path):
    rng, start = random.Random(5), dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    steps = (0, 60, 1799, 1800, 1801, 9000)
    events, want = [], {}
    for card in range(6):
        at, runs = 0, defaultdict(list)
        for n in range(40):
            step = rng.choice(steps)
            at += step
            runs[len(runs) - (0 if step >= 1800 or not runs else 1)].append(at)
            events.append({"event_id": f"{card}-{n}", "card_number": f"4 {card}", "auth_ts": (start + dt.timedelta(seconds=at)).isoformat(), "merchant_id": None, "auth_amount": 0.1})
        for times in runs.values():
            want[f"4{card}", times[0]] = (times[-1], len(times), times[4] if len(times) > 4 else None)
    rng.shuffle(events)
    events += events[:30] + [{"event_id": "bad", "card_number": "4 1", "auth_ts": "soon"}, {"event_id": "none", "card_number": " ", "auth_ts": start.isoformat()}]
    last = {"event_id": "last", "card_number": "9", "auth_ts": (start + dt.timedelta(days=40)).isoformat()}
    folder, target = tmp_path / "auths", f"{unique_name('streams')}.sessions"
    folder.mkdir()
    for number, part in enumerate([events[:100], events[100:], [last]]):
        (folder / f"{number}.json").write_text("\n".join(map(json.dumps, part)))
        start_card_sessions(spark, str(folder), target, str(tmp_path / "ckpt"), allowance="10 days").awaitTermination()
    seconds = lambda t: None if t is None else int((t.replace(tzinfo=dt.timezone.utc) - start).total_seconds())
    rows = spark.table(target).collect()
    ended = {(r.card, seconds(r.session_start)): (seconds(r.session_end), r.auths, seconds(r.alert_at)) for r in rows if r.ended}
    assert ended == want and len(want) == sum(r.ended for r in rows)
    assert all(r.merchants == 0 and float(r.amount) == pytest.approx(r.auths / 10) for r in rows)
    # Every session of five or more was alerted before it ended.
    alerts = [r for r in rows if not r.ended]
    assert alerts and all(r.auths >= 5 for r in alerts)
    for (card, first), (end, auths, _) in want.items():
        assert auths < 5 or any(a.card == card and first <= seconds(a.session_start) <= end for a in alerts)


def test_only_open_sessions_are_kept_between_runs(spark, tmp_path):
    # Made-up authorisations: five a minute apart, a copy and a sixth that arrive later, and one of the next day.
    record = lambda name, time: json.dumps({"event_id": name, "card_number": "4 1", "auth_ts": f"2025-11-{time}:00Z", "auth_amount": 1.0})
    files = [[record(f"e{n}", f"01T10:0{n}") for n in range(5)], [record("e0", "01T10:00"), record("e5", "01T10:05")], [record("next", "02T10:00")]]
    folder, target = tmp_path / "auths", f"{unique_name('streams')}.sessions"
    folder.mkdir()
    for number, lines in enumerate(files):
        (folder / f"{number}.json").write_text("\n".join(lines))
        start_card_sessions(spark, str(folder), target, str(tmp_path / "ckpt"), allowance="1 hour").awaitTermination()
        kept_in = f"{target}_open_{number % 2}"
        # The stream writes from a session of its own, so this one has to look again.
        spark.catalog.refreshTable(kept_in)
        kept = sorted(r.event_id for r in spark.table(kept_in).collect())
        assert kept == (["next"] if number == 2 else [f"e{n}" for n in range(5 + number)])
    assert sorted((r.ended, r.auths) for r in spark.table(target).collect()) == [(False, 5), (True, 6)]
