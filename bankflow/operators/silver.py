"""Silver layer: latest transaction versions, their standardised form, and card events.

The latest version of a transaction is the greatest row under one total ordering
(cursor, then amount, then description, then the other columns; NULL lowest, NaN
highest). Taking a maximum is associative and idempotent, so it has a map-side partial step,
and merging a new batch means appending it: the same maximum is taken on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.functions.columns import WHITESPACE, card_last4, clean_code, money, parse_iso_timestamp, utc_date
from bankflow.operators.reconcile import auths_once
from bankflow.sinks.tables import write_partitions

TXN_COLUMNS = schemas.TRANSACTION.fieldNames()
_ORDER = ["last_modified_ts", "amount", "description"] + [
    c for c in TXN_COLUMNS if c not in ("last_modified_ts", "amount", "description", "transaction_id")
]


def _latest_struct() -> F.Column:
    return F.max(F.struct(*[F.col(c) for c in _ORDER])).alias("v")


def latest_versions(txn: DataFrame, *, with_count: bool = True) -> DataFrame:
    """One row per non-NULL transaction_id: its latest version, plus ``version_count``."""
    keyed = txn.where(F.col("transaction_id").isNotNull())
    aggs = [_latest_struct()] + ([F.count(F.lit(1)).cast("long").alias("version_count")] if with_count else [])
    grouped = keyed.groupBy("transaction_id").agg(*aggs)
    cols = [F.col("transaction_id")] + [F.col(f"v.{c}").alias(c) for c in TXN_COLUMNS if c != "transaction_id"]
    return grouped.select(*cols, *(["version_count"] if with_count else []))


def upsert_latest(spark: SparkSession, table: str, incoming: DataFrame, batch_id: str) -> None:
    """Merge a batch of transaction versions into silver ``table`` by transaction_id.

    The batch's latest versions are appended as partition ``batch_id``; ``read_silver`` picks each
    id's latest over all batches. So a merge costs what the batch holds, whatever the table's
    size, and merging a batch again replaces its own partition and changes nothing. Rows with a
    NULL id or cursor are not merged. ``compact_silver`` keeps reads short when batches add up.
    """
    batch = latest_versions(incoming.where(F.col("last_modified_ts").isNotNull()), with_count=False)
    write_partitions(batch.withColumn("_batch_id", F.lit(batch_id)), table, "_batch_id", value=batch_id)


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every transaction in silver ``table``."""
    return latest_versions(spark.table(table), with_count=False)


def compact_silver(spark: SparkSession, table: str, target: str, batch_id: str = "compacted") -> None:
    """Write the latest versions of ``table`` as one batch of ``target``.

    ``table`` stays as it is. Batches that arrive meanwhile can be merged into either table: a
    version that both hold counts once.
    """
    upsert_latest(spark, target, read_silver(spark, table), batch_id)


def clean_transactions(latest: DataFrame) -> DataFrame:
    """Standardised latest versions: trimmed upper-case codes, exact money, UTC date."""
    return latest.select(
        "transaction_id",
        "account_id",
        "member_id",
        "transaction_timestamp",
        utc_date("transaction_timestamp").alias("transaction_date"),
        clean_code("transaction_type").alias("transaction_type"),
        money("amount").alias("amount"),
        clean_code("currency_code").alias("currency_code"),
        F.btrim("description", F.lit(WHITESPACE)).alias("description"),
        clean_code("channel").alias("channel"),
        clean_code("country_code").alias("country_code"),
        "last_modified_ts",
    )


def silver_transactions(txn: DataFrame) -> DataFrame:
    """The clean silver transaction table from raw transaction rows."""
    return clean_transactions(latest_versions(txn, with_count=False))


def silver_card_events(auths: DataFrame, clearings: DataFrame) -> DataFrame:
    """One row per authorisation with typed time, last four digits and settlement summary.

    The full card number is not carried. Clearings are summarised per event_id before the
    join, so the join is one-to-one.
    """
    summary = clearings.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).cast("long").alias("clearing_count"),
        F.sum(money("posted_amount")).cast("decimal(18,2)").alias("posted_total"),
        F.min("posting_date").alias("first_posting_date"),
    )
    a = auths_once(auths, *[c for c in auths.columns if c != "currency_code"]).select(
        "event_id",
        "member_id",
        "merchant_id",
        F.btrim("merchant_name", F.lit(WHITESPACE)).alias("merchant_name"),
        "mcc",
        "auth_amount",
        parse_iso_timestamp("auth_ts").alias("auth_ts"),
        "country_code",
        "is_card_present",
        card_last4("card_number").alias("card_number_last4"),
    )
    joined = a.join(summary, "event_id", "left")
    return joined.withColumn("clearing_count", F.coalesce("clearing_count", F.lit(0)).cast("long"))


def versions_known_by(txn: DataFrame, days: int) -> DataFrame:
    """Of every transaction, the version that was the latest ``days`` days after the start of the UTC day it is dated.

    A transaction whose date was corrected can count on both days, each by what was known then.
    """
    known = txn.where(F.col("transaction_id").isNotNull() & F.col("last_modified_ts").isNotNull())
    following = F.lead("last_modified_ts").over(Window.partitionBy("transaction_id").orderBy(*_ORDER))
    deadline = F.date_add(utc_date("transaction_timestamp"), days).cast("timestamp")
    dated = known.withColumn("_next", following).withColumn("_deadline", deadline)
    return dated.where("last_modified_ts < _deadline AND (_next IS NULL OR _next >= _deadline)").drop("_next", "_deadline")
