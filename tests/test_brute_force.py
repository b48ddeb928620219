"""Queries without reference SQL, checked against brute-force Python or stated bounds."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from bankflow.functions.columns import WHITESPACE
from bankflow.jobs import analytics, fraud, quality
from bankflow.operators import graph, silver, sketches
from bankflow.sources.tables import read_table


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _norm(name):
    if name is None:
        return None
    s = name.strip(WHITESPACE).upper()
    return " ".join(p for p in "".join(" " if c in WHITESPACE else c for c in s).split(" ") if p) if s else s


def _collapse(name):
    if name is None:
        return None
    s = name.strip(WHITESPACE).upper()
    out, prev_ws = [], False
    for c in s:
        if c in WHITESPACE:
            if not prev_ws:
                out.append(" ")
            prev_ws = True
        else:
            out.append(c)
            prev_ws = False
    return "".join(out)


def test_fuzzy_screening_matches_all_pairs(spark, tables_dir):
    got = {tuple(r) for r in fraud.fuzzy_name_screening_job(spark, tables_dir).collect()}
    auths = read_table(spark, tables_dir, "card_auths").dropDuplicates(["event_id"]).select(
        "merchant_id", "merchant_name").distinct().collect()
    merchants = {(r[0], _collapse(r[1])) for r in auths if r[1] is not None}
    lists = {_collapse(r[0]) for r in read_table(spark, tables_dir, "watchlist_entries").select("name").collect()}
    lists |= {_collapse(r[0]) for r in read_table(spark, tables_dir, "blocked_entities").select("entity_name").collect()}
    lists = {n for n in lists if n is not None and len(n) >= 8}
    want = set()
    for mid, mname in merchants:
        if len(mname) < 8:
            continue
        for lname in lists:
            if abs(len(lname) - len(mname)) <= 2:
                d = levenshtein(mname, lname)
                if d <= 2:
                    want.add((mid, mname, lname, d))
    assert got == want


def test_linked_member_groups_match_union_find(spark, tables_dir):
    got = {r["member_id"]: (r["group_id"], r["group_size"]) for r in fraud.linked_member_groups_job(spark, tables_dir).collect()}
    edges = graph.link_edges(read_table(spark, tables_dir, "txn_detail"), read_table(spark, tables_dir, "card_auths"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, k in edges.collect():
        a, b = find(("m", m)), find(("k", k))
        if a != b:
            parent[a] = b
    comps = {}
    for node in list(parent):
        if node[0] == "m":
            comps.setdefault(find(node), []).append(node[1])
    want = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    assert got == want


def test_approx_distinct_members_within_bound(spark, tables_dir):
    got = {r["auth_date"]: (r["auths"], r["approx_members"]) for r in analytics.approx_distinct_members_daily_job(spark, tables_dir).collect()}
    from bankflow.functions.columns import parse_iso_timestamp

    exact = (
        read_table(spark, tables_dir, "card_auths")
        .select(F.to_date(parse_iso_timestamp("auth_ts")).alias("d"), "member_id")
        .where("d IS NOT NULL AND member_id IS NOT NULL")
        .groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("member_id").alias("m")).collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        auths, approx = got[r["d"]]
        assert auths == r["n"] and abs(approx - r["m"]) <= 0.05 * r["m"]


def test_uniqueness_estimate_within_bound(spark, tables_dir):
    for r in quality.dq_uniqueness_approx_job(spark, tables_dir).collect():
        col = read_table(spark, tables_dir, r["table_name"]).select(r["column_name"])
        exact = col.distinct().count()
        assert r["row_count"] == col.count()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_quantiles_are_present_values_with_close_rank(spark, tables_dir):
    clean = silver.silver_transactions(read_table(spark, tables_dir, "txn_detail"))
    got = {r["transaction_type"]: r for r in sketches.approx_amount_quantiles(clean).collect()}
    values = {}
    for r in clean.where("amount IS NOT NULL").select("transaction_type", "amount").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (t, col, v)
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_bounds(spark, tables_dir):
    auths = read_table(spark, tables_dir, "card_auths")
    n = auths.count()
    exact = {r[0]: r[1] for r in auths.where("merchant_id IS NOT NULL").groupBy("merchant_id").count().collect()}
    got = {r["merchant_id"]: r for r in analytics.heavy_hitter_merchants_job(spark, tables_dir).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, r in got.items():
        assert abs(r["approx_auths"] - exact[m]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["approx_auths"] / n)


def test_stratified_sample_is_bounded_and_reproducible(spark, tables_dir):
    a = analytics.stratified_review_sample_job(spark, tables_dir)
    b = analytics.stratified_review_sample_job(spark, tables_dir)
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)
    txn = read_table(spark, tables_dir, "txn_detail")
    from bankflow.functions.columns import clean_code

    sizes = {r[0]: r[1] for r in txn.groupBy(clean_code("transaction_type")).count().collect()}
    taken = {r[0]: r[1] for r in a.groupBy("stratum").count().collect()}
    for s, n in sizes.items():
        k = taken.get(s, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    assert a.drop("stratum").exceptAll(txn).count() == 0


def test_stratified_sample_does_not_depend_on_file_splits(spark, tables_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    samples = []
    try:
        for size in ("128m", "16k"):
            spark.conf.set(key, size)
            samples.append(sorted(map(str, analytics.stratified_review_sample_job(spark, tables_dir).collect())))
    finally:
        spark.conf.set(key, before)
    assert samples[0] == samples[1]


def test_window_of_missing_amounts_has_no_total(spark):
    from bankflow.operators.windows import trailing_totals

    base = dt.datetime(2025, 11, 1)
    rows = [("paid", base, 5), ("missing", base + dt.timedelta(hours=3), None)]
    df = spark.createDataFrame(rows, "id string, t timestamp, x long").withColumn("k", F.lit(None).cast("string"))
    got = {r["id"]: (r["window_count"], r["x"]) for r in trailing_totals(df, ["k"], "t", 3_600_000_000, {"x": F.col("x")}).collect()}
    assert got == {"paid": (1, 5), "missing": (1, None)}


def test_profile_columns_against_python(spark, tables_dir):
    rows = {r["column_name"]: r for r in quality.profile_columns_job(spark, tables_dir).collect()}
    txn = read_table(spark, tables_dir, "txn_detail")
    data = txn.collect()
    assert list(rows) == txn.columns or sorted(rows) == sorted(txn.columns)
    for i, name in enumerate(txn.columns):
        values = [r[i] for r in data]
        present = [v for v in values if v is not None]
        r = rows[name]
        assert r["row_count"] == len(values) and r["null_count"] == len(values) - len(present)
        keyed = {("nan",) if isinstance(v, float) and v != v else (v,) for v in present}
        assert r["distinct_count"] == len(keyed)
        if dict(txn.dtypes)[name] == "string" and present:
            assert r["min_value"] == min(present) and r["max_value"] == max(present)


def test_long_member_chain_is_one_group(spark):
    # Made-up members linked in a chain through shared accounts, numbered out of order.
    n = 300
    order = list(range(n))
    random.Random(5).shuffle(order)
    edges = []
    for i in range(n - 1):
        edges += [(f"MEM{order[i]:05d}", f"A:{i}"), (f"MEM{order[i + 1]:05d}", f"A:{i}")]
    edges.append(("MEM99999", "A:solo"))
    df = spark.createDataFrame(edges, "member_id string, key string")
    got = {r["member_id"]: r["group_id"] for r in graph.connected_members(df, max_rounds=60).collect()}
    assert set(got.values()) == {"MEM00000"} and len(got) == n


PARTITION_JOBS = [
    fraud.velocity_features_job, fraud.geo_velocity_conflict_job, fraud.linked_member_groups_job,
    fraud.structuring_detection_job, fraud.fuzzy_name_screening_job,
]


@pytest.mark.parametrize("job", PARTITION_JOBS, ids=[j.__name__ for j in PARTITION_JOBS])
def test_results_do_not_depend_on_partition_count(spark, job):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set(key, n)
            results.append(sorted(tuple("" if v is None else str(v) for v in r) for r in job(spark, folder).collect()))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]


def test_trailing_totals_split_hot_key_exactly(spark):
    from decimal import Decimal

    from bankflow.operators.windows import trailing_totals

    rng = random.Random(11)
    base = dt.datetime(2025, 11, 1)
    rows = []
    for i in range(500):
        key = "hot" if i % 4 else f"k{i % 5}"
        t = base + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        amount = None if i % 17 == 0 else Decimal(rng.randrange(0, 10000)) / 100
        rows.append((f"id{i}", key, t, amount))
    rows.append(("same", "hot", rows[1][2], Decimal("1.00")))
    df = spark.createDataFrame(rows, "id string, k string, t timestamp, amt decimal(18,2)")
    hour = dt.timedelta(hours=1)
    for inclusive in (True, False):
        out = trailing_totals(df, ["k"], "t", 3_600_000_000, {"amt": F.col("amt")}, include_lower=inclusive,
                              slice_us=60_000_000)
        got = {r["id"]: (r["window_count"], r["amt"]) for r in out.collect()}
        assert len(got) == len(rows)
        for rid, k, t, _ in rows:
            inside = [a for _, k2, t2, a in rows if k2 == k and (t - hour <= t2 if inclusive else t - hour < t2) and t2 <= t]
            present = [a for a in inside if a is not None]
            assert got[rid] == (len(inside), sum(present) if present else None), rid


def test_running_totals_shuffle_rows_once(spark):
    from bankflow.operators.windows import trailing_totals

    df = spark.range(10).select(F.col("id").cast("string").alias("k"), F.timestamp_seconds("id").alias("t"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        plan = trailing_totals(df, ["k"], "t", 3_600_000_000, {})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    # One for the rows, and three for the totals of slices: added up, ordered by key, and brought to the rows.
    assert plan.count("Exchange hashpartitioning") == 4
