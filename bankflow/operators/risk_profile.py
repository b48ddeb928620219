"""Members' balances, activity and risk signals over a trailing period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.functions.columns import money, parse_iso_timestamp, utc_date
from bankflow.operators.alerts import ALERT_TYPES
from bankflow.operators.fraud import ctr_daily_cash
from bankflow.operators.reconcile import auths_once

MEASURES = {
    "balance": "decimal(18,2)", "balance_change": "decimal(18,2)", "txn_count": "long", "txn_total": "decimal(18,2)",
    "auth_count": "long", "auth_total": "decimal(18,2)", "cash_report_days": "long", **{kind: "long" for kind in ALERT_TYPES},
}


def account_balances_at_ends(balances: DataFrame, inside: Column) -> DataFrame:
    """``member_id, account_id, earliest, latest``: balances on an account's first and last date ``inside`` a period.

    Rows whose balance is NULL or NaN are skipped. On one date, the row written last counts. Both ends are aggregates, so a
    busy account is reduced before the shuffle.
    """
    known = balances.where(inside & F.col("balance").isNotNull() & ~F.isnan("balance"))
    return known.groupBy("member_id", "account_id").agg(
        F.min_by("balance", F.struct("balance_date", -F.col("snapshot_id"))).alias("earliest"),
        F.max_by("balance", F.struct("balance_date", "snapshot_id")).alias("latest"),
    )


def member_risk_profile(
    txn: DataFrame, clean: DataFrame, auths: DataFrame, balances: DataFrame, alerts: DataFrame, last_day: dt.date, days: int = 90
) -> DataFrame:
    """One row per member of any input, with measures over the ``days`` UTC dates that end with ``last_day``.

    Every input is reduced to one row per member first; these rows are stacked and added up, so one small shuffle joins
    them all. ``balance`` and ``balance_change`` are NULL for members without a balance in the period.
    """
    first_day = last_day - dt.timedelta(days=days - 1)
    inside = lambda day: day.between(F.lit(first_day), F.lit(last_day))
    one = F.count(F.lit(1))

    held = account_balances_at_ends(balances, inside(F.col("balance_date"))).groupBy("member_id").agg(
        F.sum(money("latest")).alias("balance"), F.sum(money("latest") - money("earliest")).alias("balance_change")
    )
    moved = clean.where(inside(F.col("transaction_date"))).groupBy("member_id").agg(one.alias("txn_count"), F.sum("amount").alias("txn_total"))
    paid = auths_once(auths, "member_id", "auth_ts", "auth_amount").where(inside(utc_date(parse_iso_timestamp("auth_ts")))).groupBy("member_id").agg(
        one.alias("auth_count"), F.sum(money("auth_amount")).alias("auth_total")
    )
    reported = ctr_daily_cash(clean).where(inside(F.col("transaction_date"))).groupBy("member_id").agg(one.alias("cash_report_days"))
    flagged = alerts.where(inside(utc_date("event_time"))).groupBy("member_id").agg(
        *[F.count_if(F.col("alert_type") == kind).alias(kind) for kind in ALERT_TYPES]
    )
    parts = [side.select("member_id").distinct() for side in (txn, auths, balances)] + [held, moved, paid, reported, flagged]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    totals = stacked.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(*[F.sum(name).cast(kind).alias(name) for name, kind in MEASURES.items()])
    return totals.fillna(0, [name for name in MEASURES if not name.startswith("balance")]).select("member_id", *MEASURES)
