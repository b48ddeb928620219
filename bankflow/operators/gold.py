"""Gold layer: member and date dimensions, the transaction fact and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.columns import WHITESPACE, card_key, clean_code, normalize_name, parse_iso_timestamp

CREDIT_TYPES = ["CREDIT", "CASH_DEPOSIT"]
DEBIT_TYPES = ["DEBIT", "ATM", "ACH", "WIRE"]
CASH_TYPES = ["CASH_DEPOSIT", "ATM"]
def _zero() -> F.Column:
    return F.lit(0).cast("decimal(18,2)")


def date_key(d) -> F.Column:
    return F.date_format(d, "yyyyMMdd").cast("int")


def member_dimension(txn: DataFrame, auths: DataFrame) -> DataFrame:
    """One row per member seen in transactions or authorisations.

    Each side is reduced per member with partial aggregation before the joins, so a member
    holding a large share of the rows costs no more shuffle than any other.
    """
    t = txn.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.min("transaction_timestamp").alias("t_first"),
        F.max("transaction_timestamp").alias("t_last"),
        F.count_distinct("account_id").alias("account_count"),
    )
    a = (
        auths.where(F.col("member_id").isNotNull())
        .select("member_id", parse_iso_timestamp("auth_ts").alias("ts"), card_key("card_number").alias("card"))
        .groupBy("member_id")
        .agg(F.min("ts").alias("a_first"), F.max("ts").alias("a_last"), F.count_distinct("card").alias("card_count"))
    )
    country = (
        txn.where(F.col("member_id").isNotNull())
        .select("member_id", clean_code("country_code").alias("cc"))
        .where(F.col("cc").isNotNull())
        .groupBy("member_id", "cc")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("member_id")
        .agg(F.min_by("cc", F.struct((-F.col("n")).alias("neg"), F.col("cc"))).alias("home_country"))
    )
    dim = t.join(a, "member_id", "full_outer").join(country, "member_id", "left")
    return dim.select(
        "member_id",
        F.least("t_first", "a_first").alias("first_seen"),
        F.greatest("t_last", "a_last").alias("last_seen"),
        F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
        F.coalesce("card_count", F.lit(0)).cast("long").alias("card_count"),
        "home_country",
    )


def date_dimension(txn: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last UTC transaction date, gaps included."""
    bounds = txn.agg(F.min(F.to_date("transaction_timestamp")).alias("lo"), F.max(F.to_date("transaction_timestamp")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    d = F.col("calendar_date")
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
        F.weekofyear(d).alias("iso_week"),
    )


def transaction_fact(clean: DataFrame) -> DataFrame:
    """Transaction fact keyed to the member and date dimensions."""
    return clean.select(
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        "member_id",
        "account_id",
        "transaction_type",
        "channel",
        "country_code",
        "amount",
        F.coalesce(F.col("transaction_type").isin(CASH_TYPES), F.lit(False)).alias("is_cash"),
    )


def _sum_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("amount"))), _zero()).cast("decimal(18,2)")


def daily_member_summary(clean: DataFrame) -> DataFrame:
    """Per member and day: counts and totals by direction, cash total, channels used."""
    t = F.col("transaction_type")
    return clean.groupBy("member_id", "transaction_date").agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"),
        F.coalesce(F.sum("amount"), _zero()).cast("decimal(18,2)").alias("total_amount"),
        _sum_if(t.isin(CREDIT_TYPES)).alias("credit_total"),
        _sum_if(t.isin(DEBIT_TYPES)).alias("debit_total"),
        _sum_if(t.isin(CASH_TYPES)).alias("cash_total"),
        F.count_distinct("channel").cast("long").alias("channels"),
    )


def channel_type_rollup(clean: DataFrame) -> DataFrame:
    """Totals by (channel, type), by channel, and overall, with ``level`` naming each row."""
    rolled = clean.rollup("channel", "transaction_type").agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "channel").otherwise("total")
    return rolled.select(level.alias("level"), "channel", "transaction_type", "txn_count", "total_amount")


def advisory_latest(docs: DataFrame) -> DataFrame:
    """Current version of each advisory across re-issued bulletins.

    The latest element is the greatest (generated_at, source_file, position) triple, with
    NULL generated_at oldest; ``issues`` counts every element carrying the id.
    """
    elems = docs.select("source_file", "generated_at", F.posexplode("advisories").alias("pos", "a"))
    elems = elems.where(F.col("a.advisory_id").isNotNull())
    order = F.struct("generated_at", "source_file", "pos")
    grouped = elems.groupBy(F.col("a.advisory_id").alias("advisory_id")).agg(
        F.max_by(F.struct("a", "source_file", "generated_at"), order).alias("v"),
        F.count(F.lit(1)).cast("long").alias("issues"),
    )
    return grouped.select(
        "advisory_id",
        F.btrim("v.a.title", F.lit(WHITESPACE)).alias("title"),
        F.col("v.a.risk_theme").alias("risk_theme"),
        F.lower(F.btrim("v.a.severity", F.lit(WHITESPACE))).alias("severity"),
        F.col("v.source_file").alias("source_file"),
        F.col("v.generated_at").alias("generated_at"),
        "issues",
    )


def list_names(watchlist: DataFrame, blocked: DataFrame) -> DataFrame:
    """Normalised sanctions and blocked names with their ids (NULL and empty names dropped)."""
    wl = watchlist.select(
        normalize_name("name").alias("name_normalized"),
        F.col("watchlist_id"),
        F.lit(None).cast("string").alias("entity_id"),
        F.lit(None).cast("string").alias("status"),
    )
    bl = blocked.select(
        normalize_name("entity_name").alias("name_normalized"),
        F.lit(None).cast("string").alias("watchlist_id"),
        F.col("entity_id"),
        F.col("status"),
    )
    both = wl.unionByName(bl)
    return both.where(F.col("name_normalized").isNotNull() & (F.col("name_normalized") != ""))


def compliance_names_unified(watchlist: DataFrame, blocked: DataFrame) -> DataFrame:
    """One screening row per normalised list name, with the ids behind it."""
    names = list_names(watchlist, blocked)
    return names.groupBy("name_normalized").agg(
        F.sort_array(F.collect_set("watchlist_id")).alias("watchlist_ids"),
        F.sort_array(F.collect_set("entity_id")).alias("blocked_ids"),
        F.coalesce(F.bool_or(clean_code("status") == "ACTIVE"), F.lit(False)).alias("active_block"),
    )


