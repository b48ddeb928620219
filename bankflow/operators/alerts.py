"""Fraud alerts: every event that a fraud rule flags, in one shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.columns import money, normalize_name, parse_iso_timestamp, utc_date
from bankflow.operators.fraud import (
    card_testing_bursts,
    counted_near_deposits,
    geo_velocity_conflict,
    rapid_atm_transactions,
    timed_card_auths,
)
from bankflow.operators.gold import list_names
from bankflow.operators.reconcile import auths_once

ALERT_TYPES = ("rapid_atm", "structuring", "card_testing", "geo_conflict", "listed_merchant")
ALERT_KEY = ["alert_type", "event_id"]


def _alerts(kind: str, events: DataFrame, event_id: str, time: F.Column, amount: F.Column) -> DataFrame:
    return events.select(
        F.lit(kind).alias("alert_type"), F.col(event_id).alias("event_id"), "member_id", time.alias("event_time"), amount.alias("amount")
    )


def fraud_alerts(clean: DataFrame, auths: DataFrame, watchlist: DataFrame, blocked: DataFrame, tiny_below: float = 2.00) -> DataFrame:
    """One row per rule and flagged event: ``alert_type, event_id, member_id, event_time, amount``.

    ``clean`` holds the clean silver transactions. The member is the event's own. An event that several rules flag has a
    row for each. A merchant counts as listed under the name it used, so its other names flag nothing.
    """
    txn_time, txn_amount = F.col("transaction_timestamp"), F.col("amount")
    auth_time, auth_amount = parse_iso_timestamp("auth_ts"), money("auth_amount")
    near = counted_near_deposits(clean).where("count_7d >= 3")

    timed = timed_card_auths(auths)
    days = card_testing_bursts(auths, tiny_below).select("card", "auth_date")
    tiny = timed.where(F.col("auth_amount") < tiny_below).withColumn("auth_date", utc_date("auth_instant")).join(days, ["card", "auth_date"], "left_semi")
    second = geo_velocity_conflict(auths).select(F.col("second_event").alias("event_id"))
    abroad = timed.join(second, "event_id", "left_semi")

    names = list_names(watchlist, blocked).select("name_normalized")
    named = auths_once(auths, "merchant_name", "member_id", "auth_ts", "auth_amount").withColumn("name_normalized", normalize_name("merchant_name"))
    listed = named.join(names, "name_normalized", "left_semi")
    return (
        _alerts("rapid_atm", rapid_atm_transactions(clean), "transaction_id", txn_time, txn_amount)
        .unionByName(_alerts("structuring", near, "transaction_id", txn_time, txn_amount))
        .unionByName(_alerts("card_testing", tiny, "event_id", auth_time, auth_amount))
        .unionByName(_alerts("geo_conflict", abroad, "event_id", auth_time, auth_amount))
        .unionByName(_alerts("listed_merchant", listed, "event_id", auth_time, auth_amount))
    )
