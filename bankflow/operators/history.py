"""History of the member dimension: which accounts, cards and home country a member had on which dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions.columns import card_key, clean_code, parse_iso_timestamp, utc_date
from bankflow.operators.gold import date_key, transaction_fact

STATE = ["account_count", "card_count", "home_country"]


def member_days(txn: DataFrame, auths: DataFrame) -> DataFrame:
    """``member_id, day``, the member's state at the end of that day, and ``version_number``, for every day with activity.

    All inputs are first reduced to days, so a member with much of the data is no burden. A country's running count never falls, so the
    leading country is the greatest count reached so far, the smallest code of equals.
    """
    t = txn.where(F.col("member_id").isNotNull() & F.col("transaction_timestamp").isNotNull()).select(
        "member_id", "account_id", clean_code("country_code").alias("country"), utc_date("transaction_timestamp").alias("day")
    )
    a = auths.where(F.col("member_id").isNotNull()).select(
        "member_id", card_key("card_number").alias("card"), utc_date(parse_iso_timestamp("auth_ts")).alias("day")
    ).where(F.col("day").isNotNull())

    def first_seen(rows: DataFrame, column: str, name: str) -> DataFrame:
        firsts = rows.where(F.col(column).isNotNull()).groupBy("member_id", column).agg(F.min("day").alias("day"))
        return firsts.groupBy("member_id", "day").agg(F.count(F.lit(1)).alias(name))

    counted = t.where(F.col("country").isNotNull()).groupBy("member_id", "country", "day").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("member_id", "country").orderBy("day"))
    leading = counted.withColumn("lead", F.struct((-so_far).alias("count"), F.col("country"))).groupBy("member_id", "day").agg(F.min("lead").alias("lead"))

    parts = t.select("member_id", "day").distinct()
    for part in (a.select("member_id", "day").distinct(), first_seen(t, "account_id", "accounts"), first_seen(a, "card", "cards"), leading):
        parts = parts.unionByName(part, allowMissingColumns=True)
    days = parts.groupBy("member_id", "day").agg(F.sum("accounts").alias("accounts"), F.sum("cards").alias("cards"), F.min("lead").alias("lead"))
    upto = Window.partitionBy("member_id").orderBy("day")
    states = days.select(
        "member_id", "day",
        F.coalesce(F.sum("accounts").over(upto), F.lit(0)).alias("account_count"),
        F.coalesce(F.sum("cards").over(upto), F.lit(0)).alias("card_count"),
        F.min("lead").over(upto)["country"].alias("home_country"),
    )
    state = F.struct(*STATE)
    starts = states.withColumn("_starts", F.coalesce(~state.eqNullSafe(F.lag(state).over(upto)), F.lit(True)).cast("int"))
    return starts.withColumn("version_number", F.sum("_starts").over(upto).cast("int")).drop("_starts")


def member_history(days: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per version of a member: ``valid_from``, ``valid_to`` (NULL for the latest), its number, state and number of clean transactions.

    ``days`` comes from ``member_days``. Every transaction's day is among them, so it falls into exactly one version. Both sides of the
    join grow with the members, and stored files are far smaller than their rows, so neither is ever broadcast.
    """
    dated = clean.groupBy("member_id", F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    versions = days.join(dated.hint("merge"), ["member_id", "day"], "left").groupBy("member_id", "version_number", *STATE).agg(
        F.min("day").alias("valid_from"), F.coalesce(F.sum("n"), F.lit(0)).alias("txn_count")
    )
    following = F.lead("valid_from").over(Window.partitionBy("member_id").orderBy("valid_from"))
    return versions.select("member_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "version_number", *STATE, "txn_count")


def versioned_fact(clean: DataFrame, days: DataFrame) -> DataFrame:
    """The transaction fact with ``member_version``, the version of its member that held on the transaction's date.

    Like the fact, ``days`` grows with the members, so it is never broadcast.
    """
    fact = transaction_fact(clean)
    version = days.select("member_id", date_key("day").alias("date_key"), F.col("version_number").alias("member_version"))
    return fact.join(version.hint("merge"), ["member_id", "date_key"]).select(*fact.columns, "member_version")
