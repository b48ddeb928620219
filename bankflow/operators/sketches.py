"""Approximate and sampled summaries for very large feeds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna style summaries for
quantiles) merge across partitions in constant memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions.columns import clean_code, money, parse_iso_timestamp, utc_date

# Binary logarithm of the distinct-count sketch's size: a standard error below 1%. Small counts are
# kept as lists, so they are close to exact and cheap to send.
DISTINCT_LOG_SIZE = 14
# Where a row stands in its files, whatever way they are split into tasks.
ROW_PLACE = ("_metadata.file_name", "_metadata.row_index")
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_daily(auths: DataFrame) -> DataFrame:
    """Per UTC day: exact authorisation count and estimated distinct members."""
    a = auths.select(utc_date(parse_iso_timestamp("auth_ts")).alias("auth_date"), "member_id")
    a = a.where(F.col("auth_date").isNotNull() & F.col("member_id").isNotNull())
    return a.groupBy("auth_date").agg(
        F.count(F.lit(1)).cast("long").alias("auths"),
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", DISTINCT_LOG_SIZE)).cast("long").alias("approx_members"),
    )


def approx_amount_quantiles(clean: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per transaction type: count of amounts and approximate quantiles (actual values)."""
    amt = F.col("amount").cast("double")
    rows = clean.where(F.col("amount").isNotNull())
    agg = rows.groupBy("transaction_type").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx(amt, list(quantiles), QUANTILE_ACCURACY).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("transaction_type", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitter_merchants(auths: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``min_share`` of all authorisations.

    Counts come from a hash aggregate with map-side combining, so a dominant merchant is
    pre-counted on every executor; the total is a single scalar.
    """
    total = auths.count()
    counts = auths.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).cast("long").alias("approx_auths")
    )
    if total == 0:
        return counts.where(F.lit(False)).withColumn("share", F.lit(None).cast("double"))
    hits = counts.where(F.col("approx_auths") >= F.lit(min_share * total))
    return hits.withColumn("share", (F.col("approx_auths") / F.lit(float(total))).cast("double"))


def stratified_review_sample(txn: DataFrame, fraction: float = 0.01, seed: int = 20260101) -> DataFrame:
    """Each row taken independently with probability ``fraction`` within its type stratum.

    A hash of the seed and the row's place in its file decides, so the same seed and files give
    the same sample however they are read. ``txn`` must come straight from Parquet files.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), *ROW_PLACE), F.lit(1_000_000))
    rows = txn.select("*", clean_code("transaction_type").alias("stratum"), chance.alias("_chance"))
    return rows.where(F.col("_chance") < int(fraction * 1_000_000)).drop("_chance")


def top_merchants_by_spend(clearings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the greatest posted totals, ties by merchant_id."""
    totals = clearings.groupBy("merchant_id").agg(
        F.sum(money("posted_amount")).cast("decimal(18,2)").alias("posted_total"),
        F.count(F.lit(1)).cast("long").alias("clearings"),
    )
    order = [F.col("posted_total").desc_nulls_last(), F.col("merchant_id").asc_nulls_first()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("merchant_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("merchant_rank", "merchant_id", "posted_total", "clearings")
