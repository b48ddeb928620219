"""Approximate summaries, samples, rankings and governed views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.jobs._common import table
from bankflow.jobs.silver_gold import WHITESPACE_SQL, money_sql
from bankflow.operators import governance, silver, sketches

ALLOWED_COUNTRIES = ["US", "CA"]
REVIEW_SEED = 20260101


def approx_distinct_members_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active card members per day."""
    return sketches.approx_distinct_members_daily(table(spark, tables_dir, "card_auths"))


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per transaction type."""
    return sketches.approx_amount_quantiles(silver.silver_transactions(table(spark, tables_dir, "txn_detail")))


def heavy_hitter_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants taking at least one percent of all authorisations."""
    return sketches.heavy_hitter_merchants(table(spark, tables_dir, "card_auths"))


def stratified_review_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent review sample within each transaction type."""
    return sketches.stratified_review_sample(table(spark, tables_dir, "txn_detail"), 0.01, REVIEW_SEED)


def top_merchants_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten merchants with the largest posted settlement totals."""
    return sketches.top_merchants_by_spend(table(spark, tables_dir, "card_clearings"))


TOP_MERCHANTS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posted_total DESC NULLS LAST, merchant_id ASC NULLS FIRST) AS INTEGER)
         AS merchant_rank, merchant_id, posted_total, clearings
FROM (SELECT merchant_id, sum({money_sql('posted_amount')})::DECIMAL(18,2) AS posted_total, count(*) AS clearings
      FROM card_clearings GROUP BY merchant_id)
ORDER BY posted_total DESC NULLS LAST, merchant_id ASC NULLS FIRST LIMIT 10
"""


def masked_card_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorisations with the card number masked to its last four characters."""
    return governance.masked_card_view(table(spark, tables_dir, "card_auths"))


MASKED_CARD_VIEW_SQL = """
SELECT event_id,
       CASE WHEN card_number IS NULL OR card_number = '' THEN NULL
            WHEN length(card_number) <= 4 THEN repeat('*', length(card_number))
            ELSE repeat('*', length(card_number) - 4) || right(card_number, 4) END AS masked_card,
       member_id, merchant_id, merchant_name, mcc, auth_amount, currency_code, auth_ts, country_code, is_card_present
FROM card_auths
"""


def row_filtered_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions restricted to the countries a reader may see (US and CA)."""
    return governance.row_filtered_view(table(spark, tables_dir, "txn_detail"), ALLOWED_COUNTRIES)


ROW_FILTERED_VIEW_SQL = f"""
SELECT * FROM txn_detail WHERE upper(trim(country_code, {WHITESPACE_SQL}))
  IN ('US', 'CA')
"""

HEAVY_HITTER_MERCHANTS_SQL = """
SELECT merchant_id, count(*) AS approx_auths, count(*) / (SELECT count(*) FROM card_auths) AS share
FROM card_auths WHERE merchant_id IS NOT NULL GROUP BY merchant_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM card_auths)
"""
