"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankflow.functions import (
    batch_label,
    card_key,
    card_last4,
    iso_text,
    mask_card,
    money,
    normalize_name,
    parse_iso_timestamp,
)

UTC = dt.timezone.utc


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_card_last4(spark):
    # Made-up card numbers.
    df = _one_col(spark, ["4000000000000077", None, "", "12", "4000 0000 0235 9862", "0900"])
    got = [r[0] for r in df.select(card_last4("v")).collect()]
    assert got == ["0077", None, None, "12", "9862", "0900"]


def test_normalize_name_strips_unicode_space_and_uppercases(spark):
    df = _one_col(spark, ["acme Trading\n", "\u3000Zoé & co\u00a0", " a  b\t", None, " \t\u3000", "x.y,  Z"])
    got = [r[0] for r in df.select(normalize_name("v")).collect()]
    assert got == ["ACME TRADING", "ZOÉ & CO", "A  B", None, "", "X.Y,  Z"]


def test_normalize_name_is_idempotent(spark):
    df = _one_col(spark, [" Ab ", "x", None])
    once = df.select(normalize_name("v").alias("v"))
    twice = once.select(normalize_name("v").alias("v"))
    assert once.collect() == twice.collect()


def test_parse_iso_timestamp(spark):
    texts = [
        "2025-11-05T06:15:56.258391+00:00",
        "2025-11-05T06:15:56Z",
        "2025-11-05T11:45:56+05:30",
        "2025-11-05T01:15:56-05:00",
        "2025-11-05T06:15:56",
        "11/05/2025 06:15",
        "2025-02-30T00:00:00Z",
        "2025-11-05T06:15:56.1234567Z",
        None,
        "",
    ]
    got = [r[0] for r in _one_col(spark, texts).select(parse_iso_timestamp("v")).collect()]
    base = dt.datetime(2025, 11, 5, 6, 15, 56)
    assert got[0] == base.replace(microsecond=258391)
    assert got[1:5] == [base, base, base, base]
    assert got[5:] == [None] * 5


def test_parse_does_not_depend_on_session_zone(spark):
    df = _one_col(spark, ["2025-11-05T06:15:56"])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(parse_iso_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 11, 5, 6, 15, 56, tzinfo=UTC).timestamp() * 1_000_000)


def test_batch_label_and_iso_text(spark):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 999999, tzinfo=UTC)
    df = spark.createDataFrame([(ts,), (dt.datetime(2026, 1, 2, tzinfo=UTC),)], "t timestamp")
    got = df.select(batch_label("t"), iso_text("t")).collect()
    assert tuple(got[0]) == ("batch-20260102030405", "2026-01-02T03:04:05.999999+00:00")
    assert tuple(got[1]) == ("batch-20260102000000", "2026-01-02T00:00:00.000000+00:00")


def test_mask_card(spark):
    df = _one_col(spark, ["1234567890123456", "12", "1234", "12345", None, "", "4000 0000"])
    got = [r[0] for r in df.select(mask_card("v")).collect()]
    assert got == ["************3456", "**", "****", "*2345", None, None, "*****0000"]


def test_card_key(spark):
    df = _one_col(spark, ["4000 0000 0235 9862", "", " ", None])
    assert [r[0] for r in df.select(card_key("v")).collect()] == ["4000000002359862", None, None, None]


def test_money_rounds_half_up_and_drops_nan(spark):
    df = _one_col(spark, [0.125, 2.5, -0.125, float("nan"), None, 250000.0], "double")
    got = [r[0] for r in df.select(money("v")).collect()]
    assert got == [Decimal("0.13"), Decimal("2.50"), Decimal("-0.13"), None, None, Decimal("250000.00")]


def test_large_amounts_are_not_dropped(spark):
    amounts = spark.createDataFrame([(1.5,), (float("nan"),), (float("-inf"),), (None,)], "a double")
    assert [r.m and float(r.m) for r in amounts.select(money("a").alias("m")).collect()] == [1.5, None, None, None]
    with pytest.raises(Exception, match="OUT_OF_RANGE|OVERFLOW|cannot be represented"):
        spark.createDataFrame([(1e17,)], "a double").select(money("a")).collect()
