"""Suspicious-activity case candidates: per-member signals combined into one scored row.

Each signal is first reduced to one row per member (hash aggregates with map-side
combining), then the signals are joined on member_id, so the joins are between
member-sized tables whatever the size of the feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.columns import card_key, normalize_name, parse_iso_timestamp, utc_date
from bankflow.operators.fraud import card_testing_bursts, ctr_daily_cash, structuring_detection, velocity_features
from bankflow.operators.gold import compliance_names_unified
from bankflow.operators.reconcile import auths_once

# Weight of each signal in the case score.
WEIGHTS = {"list_hits": 5.0, "structuring": 4.0, "ctr_days": 2.0, "velocity_alerts": 1.0, "testing_bursts": 3.0, "settled_hits": 2.0}
VELOCITY_ALERT_AUTHS_1H = 5


def sar_case_candidates(
    clean: DataFrame, auths: DataFrame, clearings: DataFrame, watchlist: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Members with at least one signal, their signal counts, reasons and a weighted score.

    ``list_hits`` are authorisations at listed merchants, ``settled_hits`` those of them that were
    also paid out. A testing burst counts for the members who used the card that day.
    """
    a = auths_once(auths, "member_id", "merchant_name", "card_number", "auth_ts").where(F.col("member_id").isNotNull())
    names = compliance_names_unified(watchlist, blocked).select("name_normalized")
    hits = a.withColumn("name_normalized", normalize_name("merchant_name")).join(names, "name_normalized", "left_semi")
    list_hits = hits.groupBy("member_id").agg(F.count(F.lit(1)).alias("list_hits"))
    settled = clearings.where((F.col("posted_amount") > 0) & ~F.isnan("posted_amount")).select("event_id")
    settled_hits = hits.join(settled, "event_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias("settled_hits"))
    structuring = structuring_detection(clean).select("member_id", F.lit(1).alias("structuring"))
    ctr = ctr_daily_cash(clean).groupBy("member_id").agg(F.count(F.lit(1)).alias("ctr_days"))
    vel = velocity_features(auths).where(F.col("auths_1h") >= VELOCITY_ALERT_AUTHS_1H).select("event_id")
    velocity = a.join(vel, "event_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias("velocity_alerts"))
    day = utc_date(parse_iso_timestamp("auth_ts")).alias("auth_date")
    card_member = a.select(card_key("card_number").alias("card"), day, "member_id").where(F.col("card").isNotNull()).distinct()
    bursts = (
        card_testing_bursts(auths).select("card", "auth_date").join(card_member, ["card", "auth_date"])
        .groupBy("member_id").agg(F.count(F.lit(1)).alias("testing_bursts"))
    )
    signals = [list_hits, structuring, ctr, velocity, bursts, settled_hits]
    joined = reduce(lambda x, y: x.join(y, "member_id", "full_outer"), signals)
    cols = list(WEIGHTS)
    filled = joined.select("member_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    score = reduce(lambda x, y: x + y, [F.col(c) * F.lit(w) for c, w in WEIGHTS.items()])
    reasons = F.filter(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in cols]), lambda r: r.isNotNull())
    return filled.withColumn("score", score.cast("double")).withColumn("reasons", reasons)
