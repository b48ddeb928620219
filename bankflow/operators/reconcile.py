"""Reconciliation of card authorisations with clearings, and of sources with bronze tables.

Authorisations are de-duplicated on ``event_id`` (redeliveries are identical copies) and
joined to clearings on ``event_id`` with a shuffle join on a near-unique key. Clearings
with a NULL ``event_id`` never take part in the join: they would all hash to one task,
so they are set aside and added back as unmatched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.columns import clean_code, money

MATCH_TOLERANCE = 0.005


def auths_once(auths: DataFrame, *columns: str) -> DataFrame:
    """One authorisation per event_id, with ``event_id`` and the given ``columns`` (all if none).

    Authorisations that share an event_id are identical redeliveries, so after projecting
    the needed columns, removing duplicate rows leaves one per event_id. Projecting first
    keeps Parquet column pruning, and grouping on the projected row runs as a hash
    aggregate with map-side combining (keeping the first row per event_id would need a
    sort-based aggregate for the text columns).
    """
    if columns:
        auths = auths.select("event_id", *[c for c in dict.fromkeys(columns) if c != "event_id"])
    return auths.distinct()


def _clearings_with_event(clearings: DataFrame) -> DataFrame:
    return clearings.where(F.col("event_id").isNotNull())


def matched_pairs(auths: DataFrame, clearings: DataFrame, auth_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every (authorisation, clearing) pair sharing an event_id, with a pair ``status``.

    Columns are prefixed ``a_`` (authorisation; ``auth_amount`` plus ``auth_columns``) and
    ``c_`` (clearing), plus ``event_id``.
    """
    once = auths_once(auths, "auth_amount", *auth_columns)
    a = once.select("event_id", *[F.col(c).alias(f"a_{c}") for c in once.columns if c != "event_id"])
    c = _clearings_with_event(clearings).select(
        "event_id", *[F.col(x).alias(f"c_{x}") for x in clearings.columns if x != "event_id"]
    )
    pairs = a.join(c, "event_id", "inner")
    return pairs.withColumn("status", _pair_status(F.col("a_auth_amount"), F.col("c_posted_amount")))


def _pair_status(auth_amount, posted_amount):
    close = F.abs(posted_amount - auth_amount) < F.lit(MATCH_TOLERANCE)
    both = auth_amount.isNotNull() & posted_amount.isNotNull()
    return F.when(both & F.coalesce(close, F.lit(False)), "matched").otherwise("amount_mismatch")


def reconcile_auths_clearings(auths: DataFrame, clearings: DataFrame) -> DataFrame:
    """Pairs, authorisations without clearing and clearings without authorisation."""
    a = auths_once(auths, "auth_amount").select("event_id", "auth_amount", F.lit(True).alias("auth_present"))
    c = _clearings_with_event(clearings).select(
        "event_id", "clearing_id", "posted_amount", F.lit(True).alias("clearing_present")
    )
    joined = a.join(c, "event_id", "full_outer")
    has_a = F.coalesce(F.col("auth_present"), F.lit(False))
    has_c = F.coalesce(F.col("clearing_present"), F.lit(False))
    status = (
        F.when(has_a & has_c, _pair_status(F.col("auth_amount"), F.col("posted_amount")))
        .when(has_a, "auth_only")
        .otherwise("clearing_only")
    )
    paired = joined.select(
        "event_id",
        "clearing_id",
        "auth_amount",
        "posted_amount",
        (F.col("posted_amount") - F.col("auth_amount")).alias("difference"),
        status.alias("status"),
    )
    no_event = clearings.where(F.col("event_id").isNull()).select(
        "event_id",
        "clearing_id",
        F.lit(None).cast("double").alias("auth_amount"),
        "posted_amount",
        F.lit(None).cast("double").alias("difference"),
        F.lit("clearing_only").alias("status"),
    )
    return paired.unionByName(no_event)


def unmatched_auths(auths: DataFrame, clearings: DataFrame, as_of) -> DataFrame:
    """Authorisations no clearing settles, with their age in days at ``as_of``."""
    from bankflow.functions.columns import parse_iso_timestamp, utc_date

    a = auths_once(auths, "member_id", "merchant_id", "auth_amount", "auth_ts")
    open_ = a.join(_clearings_with_event(clearings).select("event_id"), "event_id", "left_anti")
    auth_date = utc_date(parse_iso_timestamp("auth_ts"))
    return open_.select(
        "event_id",
        "member_id",
        "merchant_id",
        "auth_amount",
        auth_date.alias("auth_date"),
        F.datediff(F.lit(as_of).cast("date"), auth_date).alias("age_days"),
    )


def orphan_clearings(auths: DataFrame, clearings: DataFrame) -> DataFrame:
    """Clearings with no event_id, or whose event_id no authorisation carries."""
    known = auths.select("event_id").distinct()
    cols = ["clearing_id", "event_id", "member_id", "posted_amount", "posting_date"]
    unknown = _clearings_with_event(clearings).join(known, "event_id", "left_anti").select(
        *cols, F.lit("unknown_event").alias("reason")
    )
    missing = clearings.where(F.col("event_id").isNull()).select(*cols, F.lit("no_event_id").alias("reason"))
    return unknown.unionByName(missing)


def duplicate_clearings(clearings: DataFrame) -> DataFrame:
    """Authorisations settled by two or more clearings."""
    grouped = _clearings_with_event(clearings).groupBy("event_id").agg(
        F.count(F.lit(1)).cast("long").alias("clearing_count"),
        F.sum(money("posted_amount")).cast("decimal(18,2)").alias("total_posted"),
        F.min("posting_date").alias("first_posting_date"),
        F.max("posting_date").alias("last_posting_date"),
    )
    return grouped.where(F.col("clearing_count") >= 2)


def settlement_variance_by_merchant(auths: DataFrame, clearings: DataFrame) -> DataFrame:
    """Authorised against posted totals per authorisation merchant over matched pairs.

    The aggregation is partial on each executor before the shuffle, so a merchant that
    takes a large share of authorisations does not overload one task.
    """
    pairs = matched_pairs(auths, clearings, ("merchant_id",))
    grouped = pairs.groupBy(F.col("a_merchant_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.count_if(F.col("status") == "amount_mismatch").cast("long").alias("mismatched_pairs"),
        F.sum(money("a_auth_amount")).cast("decimal(18,2)").alias("total_authorised"),
        F.sum(money("c_posted_amount")).cast("decimal(18,2)").alias("total_posted"),
    )
    return grouped.withColumn(
        "variance", (F.col("total_posted") - F.col("total_authorised")).cast("decimal(18,2)")
    )


def clearing_attribute_mismatch(auths: DataFrame, clearings: DataFrame) -> DataFrame:
    """Pairs whose member, merchant or country differs between authorisation and clearing."""
    pairs = matched_pairs(auths, clearings, ("member_id", "merchant_id", "country_code"))
    diff = {f: ~F.col(f"a_{f}").eqNullSafe(F.col(f"c_{f}")) for f in ("member_id", "merchant_id", "country_code")}
    out = pairs.select(
        F.col("c_clearing_id").alias("clearing_id"),
        "event_id",
        diff["member_id"].alias("member_differs"),
        diff["merchant_id"].alias("merchant_differs"),
        diff["country_code"].alias("country_differs"),
    )
    return out.where(F.col("member_differs") | F.col("merchant_differs") | F.col("country_differs"))


def daily_settlement_totals(clearings: DataFrame) -> DataFrame:
    """Posted totals and reversals per posting date and cleaned currency."""
    amt = F.col("posted_amount")
    return clearings.groupBy("posting_date", clean_code("currency_code").alias("currency")).agg(
        F.count(F.lit(1)).cast("long").alias("clearings"),
        F.sum(money(amt)).cast("decimal(18,2)").alias("posted_total"),
        F.count_if(amt < 0).cast("long").alias("reversals"),
        F.sum(F.when(amt < 0, money(amt))).cast("decimal(18,2)").alias("reversal_total"),
    )


def source_target_totals(
    txn: DataFrame, auths: DataFrame, clearings: DataFrame, txn_bronze: DataFrame, card_bronze: DataFrame
) -> DataFrame:
    """Row counts and amount totals of each feed against what landed in bronze.

    All six sides are tagged and stacked, then totalled in one aggregation. Transactions
    without a cursor are not loaded, so they are left out of the source side.
    """
    sides = [
        ("transactions", "source", txn.where(F.col("last_modified_ts").isNotNull()), "amount"),
        ("transactions", "target", txn_bronze, "amount"),
        ("card_auths", "source", auths, "auth_amount"),
        ("card_auths", "target", card_bronze.where(F.col("clearing_id").isNull()), "auth_amount"),
        ("card_clearings", "source", clearings, "posted_amount"),
        ("card_clearings", "target", card_bronze.where(F.col("clearing_id").isNotNull()), "posted_amount"),
    ]
    stacked = None
    for feed, side, df, amount in sides:
        part = df.select(F.lit(feed).alias("feed"), F.lit(side).alias("side"), money(amount).alias("amt"))
        stacked = part if stacked is None else stacked.unionByName(part)
    is_src = F.col("side") == "source"
    totals = stacked.groupBy("feed").agg(
        F.count_if(is_src).cast("long").alias("source_rows"),
        F.count_if(~is_src).cast("long").alias("target_rows"),
        F.sum(F.when(is_src, F.col("amt"))).cast("decimal(18,2)").alias("source_amount"),
        F.sum(F.when(~is_src, F.col("amt"))).cast("decimal(18,2)").alias("target_amount"),
    )
    balanced = (F.col("source_rows") == F.col("target_rows")) & F.col("source_amount").eqNullSafe(F.col("target_amount"))
    return totals.withColumn("balanced", balanced)
