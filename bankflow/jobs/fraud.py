"""Fraud, anti-money-laundering and screening jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.jobs._common import table
from bankflow.jobs.feed_functions import iso_instant_sql
from bankflow.jobs.silver_gold import CLEAN_SQL, LIST_NAMES_SQL, WHITESPACE_SQL, money_sql
from bankflow.operators import fraud, graph, screening, silver


def _auths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "card_auths")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_transactions(table(spark, tables_dir, "txn_detail"))


_ALL_AUTHS_SQL = f"""
(SELECT *, nullif(replace(card_number, ' ', ''), '') AS card, {iso_instant_sql('auth_ts')} AS auth_instant
 FROM (SELECT DISTINCT ON (event_id) * FROM card_auths))
"""
TIMED_AUTHS_SQL = f"(SELECT * FROM {_ALL_AUTHS_SQL} WHERE card IS NOT NULL AND auth_instant IS NOT NULL)"


def velocity_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per authorisation, the card's count, amount and merchant spread over the last hour and day."""
    return fraud.velocity_features(_auths(spark, tables_dir))


VELOCITY_FEATURES_SQL = f"""
WITH a AS (SELECT *, epoch_us(auth_instant) AS t, {money_sql('auth_amount')} AS amt FROM {TIMED_AUTHS_SQL})
SELECT event_id, card, auth_instant,
       count(*) OVER h AS auths_1h, coalesce(sum(amt) OVER h, 0)::DECIMAL(18,2) AS amount_1h,
       count(*) OVER d AS auths_24h, coalesce(sum(amt) OVER d, 0)::DECIMAL(18,2) AS amount_24h,
       count(DISTINCT merchant_id) OVER d AS merchants_24h
FROM a
WINDOW h AS (PARTITION BY card ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY card ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""


def card_testing_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-days with repeated tiny authorisations."""
    return fraud.card_testing_bursts(_auths(spark, tables_dir))


CARD_TESTING_BURSTS_SQL = f"""
SELECT card, CAST(timezone('UTC', auth_instant) AS DATE) AS auth_date,
       count(*) FILTER (WHERE auth_amount < 2.0) AS tiny_auths,
       count(DISTINCT merchant_id) FILTER (WHERE auth_amount < 2.0) AS merchants,
       count(*) AS total_auths,
       min(auth_instant) FILTER (WHERE auth_amount < 2.0) AS first_tiny,
       max(auth_instant) FILTER (WHERE auth_amount < 2.0) AS last_tiny
FROM {TIMED_AUTHS_SQL} GROUP BY 1, 2 HAVING count(*) FILTER (WHERE auth_amount < 2.0) >= 2
"""


def geo_velocity_conflict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one card's authorisations in different countries within an hour."""
    return fraud.geo_velocity_conflict(_auths(spark, tables_dir))


GEO_VELOCITY_CONFLICT_SQL = f"""
WITH a AS (SELECT event_id, card, epoch_us(auth_instant) AS t, upper(trim(country_code, {WHITESPACE_SQL})) AS country
           FROM {TIMED_AUTHS_SQL} WHERE country_code IS NOT NULL)
SELECT x.event_id AS first_event, y.event_id AS second_event, x.card, x.country AS first_country,
       y.country AS second_country, ((y.t - x.t) // 60000000)::BIGINT AS minutes_apart
FROM a x JOIN a y ON x.card = y.card AND y.t >= x.t AND y.t <= x.t + 3600000000 AND x.country <> y.country
 AND (y.t > x.t OR x.event_id < y.event_id)
"""


def rapid_atm_withdrawals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ATM withdrawals that are at least the fourth on their account within an hour."""
    return fraud.rapid_atm_withdrawals(_clean(spark, tables_dir))


RAPID_ATM_WITHDRAWALS_SQL = f"""
SELECT * FROM (
  SELECT transaction_id, account_id, transaction_timestamp,
         count(*) OVER w AS atm_count_1h, sum(amount) OVER w AS amount_1h
  FROM (SELECT *, epoch_us(transaction_timestamp) AS t FROM ({CLEAN_SQL}) WHERE transaction_type = 'ATM')
  WINDOW w AS (PARTITION BY account_id ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW))
WHERE atm_count_1h >= 4
"""


def ctr_daily_cash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency-transaction-report candidates: daily cash deposits above 10,000."""
    return fraud.ctr_daily_cash(_clean(spark, tables_dir))


CTR_DAILY_CASH_SQL = f"""
SELECT member_id, transaction_date, sum(amount)::DECIMAL(18,2) AS cash_total, count(*) AS deposits,
       list_sort(list(DISTINCT account_id)) AS accounts
FROM ({CLEAN_SQL}) WHERE transaction_type = 'CASH_DEPOSIT' AND amount > 0
GROUP BY 1, 2 HAVING sum(amount) > 10000
"""


def structuring_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with three or more cash deposits just under the threshold within a week."""
    return fraud.structuring_detection(_clean(spark, tables_dir))


STRUCTURING_DETECTION_SQL = f"""
WITH n AS (SELECT *, count(*) OVER (PARTITION BY member_id ORDER BY epoch_us(transaction_timestamp)
                                    RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS c
           FROM ({CLEAN_SQL}) WHERE transaction_type = 'CASH_DEPOSIT' AND amount >= 9000 AND amount < 10000)
SELECT member_id, min(transaction_timestamp) FILTER (WHERE c >= 3) AS first_hit, max(c) AS max_count_7d,
       count(*) AS near_deposits, sum(amount)::DECIMAL(18,2) AS near_total
FROM n GROUP BY member_id HAVING max(c) >= 3
"""


def merchant_screening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card merchants whose normalised name is on the sanctions or blocked list."""
    return screening.merchant_screening(
        _auths(spark, tables_dir), table(spark, tables_dir, "watchlist_entries"),
        table(spark, tables_dir, "blocked_entities"),
    )


MERCHANT_SCREENING_SQL = f"""
WITH m AS (SELECT merchant_id, upper(trim(merchant_name, {WHITESPACE_SQL})) AS name_normalized, count(*) AS auth_count,
                  sum({money_sql('auth_amount')})::DECIMAL(18,2) AS auth_total
           FROM (SELECT DISTINCT ON (event_id) * FROM card_auths) GROUP BY 1, 2),
l AS (SELECT name_normalized,
             coalesce(list_sort(list(DISTINCT watchlist_id) FILTER (WHERE watchlist_id IS NOT NULL)), []) AS watchlist_ids,
             coalesce(list_sort(list(DISTINCT entity_id) FILTER (WHERE entity_id IS NOT NULL)), []) AS blocked_ids,
             coalesce(bool_or(upper(trim(status, {WHITESPACE_SQL})) = 'ACTIVE'), false) AS active_block
      FROM ({LIST_NAMES_SQL}) WHERE name_normalized IS NOT NULL AND name_normalized <> '' GROUP BY 1)
SELECT merchant_id, name_normalized, watchlist_ids, blocked_ids, active_block, auth_count, auth_total
FROM m JOIN l USING (name_normalized)
"""


def fuzzy_name_screening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant names within two edits of a list name."""
    return screening.fuzzy_name_screening(
        _auths(spark, tables_dir), table(spark, tables_dir, "watchlist_entries"),
        table(spark, tables_dir, "blocked_entities"),
    )


def linked_member_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members linked directly or transitively by shared cards or accounts."""
    return graph.linked_member_groups(table(spark, tables_dir, "txn_detail"), _auths(spark, tables_dir))


def shared_card_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards used by more than one member."""
    return graph.shared_card_members(_auths(spark, tables_dir))


SHARED_CARD_MEMBERS_SQL = f"""
SELECT card, list_sort(list(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL)) AS members,
       count(*) AS auth_count, min(auth_instant) AS first_seen, max(auth_instant) AS last_seen
FROM {_ALL_AUTHS_SQL} WHERE length(card) >= 12
GROUP BY card HAVING count(DISTINCT member_id) >= 2
"""
