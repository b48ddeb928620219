"""Card settlement reconciliation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bankflow.jobs._common import table
from bankflow.jobs.feed_functions import iso_instant_sql
from bankflow.operators import reconcile

AS_OF = dt.date(2026, 1, 5)


def _cards(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "card_auths"), table(spark, tables_dir, "card_clearings")


def auth_clearing_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every authorisation-clearing pair and every unmatched side, classified."""
    return reconcile.reconcile_auths_clearings(*_cards(spark, tables_dir))


_AUTHS_ONCE = "(SELECT DISTINCT ON (event_id) * FROM card_auths)"

AUTH_CLEARING_RECONCILIATION_SQL = f"""
WITH a AS {_AUTHS_ONCE},
c AS (SELECT * FROM card_clearings WHERE event_id IS NOT NULL),
j AS (SELECT coalesce(a.event_id, c.event_id) AS event_id, c.clearing_id, a.auth_amount, c.posted_amount,
             a.event_id IS NOT NULL AS ha, c.clearing_id IS NOT NULL AS hc
      FROM a FULL OUTER JOIN c ON a.event_id = c.event_id)
SELECT event_id, clearing_id, auth_amount, posted_amount, posted_amount - auth_amount AS difference,
       CASE WHEN ha AND hc THEN CASE WHEN auth_amount IS NOT NULL AND posted_amount IS NOT NULL
                                      AND abs(posted_amount - auth_amount) < 0.005 THEN 'matched'
                                     ELSE 'amount_mismatch' END
            WHEN ha THEN 'auth_only' ELSE 'clearing_only' END AS status
FROM j
UNION ALL
SELECT event_id, clearing_id, NULL, posted_amount, NULL, 'clearing_only' FROM card_clearings WHERE event_id IS NULL
"""


def unmatched_auths_aging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorisations that never cleared, with their age on the as-of date."""
    return reconcile.unmatched_auths(*_cards(spark, tables_dir), AS_OF)


UNMATCHED_AUTHS_AGING_SQL = f"""
WITH a AS {_AUTHS_ONCE},
o AS (SELECT *, CAST(timezone('UTC', {iso_instant_sql('auth_ts')}) AS DATE) AS auth_date FROM a
      WHERE NOT EXISTS (SELECT 1 FROM card_clearings c WHERE c.event_id = a.event_id))
SELECT event_id, member_id, merchant_id, auth_amount, auth_date,
       CAST(DATE '{AS_OF.isoformat()}' - auth_date AS INTEGER) AS age_days
FROM o
"""


def orphan_clearings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearings that settle no known authorisation."""
    return reconcile.orphan_clearings(*_cards(spark, tables_dir))


ORPHAN_CLEARINGS_SQL = """
SELECT clearing_id, event_id, member_id, posted_amount, posting_date,
       CASE WHEN event_id IS NULL THEN 'no_event_id' ELSE 'unknown_event' END AS reason
FROM card_clearings c
WHERE event_id IS NULL OR NOT EXISTS (SELECT 1 FROM card_auths a WHERE a.event_id = c.event_id)
"""


def duplicate_clearings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorisations settled more than once."""
    return reconcile.duplicate_clearings(table(spark, tables_dir, "card_clearings"))


DUPLICATE_CLEARINGS_SQL = """
SELECT event_id, count(*) AS clearing_count,
       CAST(sum(CASE WHEN isnan(posted_amount) THEN NULL ELSE CAST(posted_amount AS DECIMAL(18,2)) END)
            AS DECIMAL(18,2)) AS total_posted,
       min(posting_date) AS first_posting_date, max(posting_date) AS last_posting_date
FROM card_clearings WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""


def settlement_variance_by_merchant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorised against posted totals per merchant over matched pairs."""
    return reconcile.settlement_variance_by_merchant(*_cards(spark, tables_dir))


SETTLEMENT_VARIANCE_BY_MERCHANT_SQL = f"""
WITH a AS {_AUTHS_ONCE},
p AS (SELECT a.merchant_id, a.auth_amount, c.posted_amount,
             CASE WHEN a.auth_amount IS NOT NULL AND c.posted_amount IS NOT NULL
                   AND abs(c.posted_amount - a.auth_amount) < 0.005 THEN 'matched' ELSE 'amount_mismatch' END AS status
      FROM a JOIN card_clearings c ON a.event_id = c.event_id)
SELECT merchant_id, count(*) AS pairs, count(*) FILTER (WHERE status = 'amount_mismatch') AS mismatched_pairs,
       CAST(sum(CAST(auth_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_authorised,
       CAST(sum(CAST(posted_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_posted,
       CAST(sum(CAST(posted_amount AS DECIMAL(18,2))) - sum(CAST(auth_amount AS DECIMAL(18,2))) AS DECIMAL(18,2))
         AS variance
FROM p GROUP BY merchant_id
"""


def clearing_attribute_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleared authorisations whose clearing names another member, merchant or country."""
    return reconcile.clearing_attribute_mismatch(*_cards(spark, tables_dir))


CLEARING_ATTRIBUTE_MISMATCH_SQL = f"""
WITH a AS {_AUTHS_ONCE},
p AS (SELECT c.clearing_id, a.event_id, a.member_id IS DISTINCT FROM c.member_id AS member_differs,
             a.merchant_id IS DISTINCT FROM c.merchant_id AS merchant_differs,
             a.country_code IS DISTINCT FROM c.country_code AS country_differs
      FROM a JOIN card_clearings c ON a.event_id = c.event_id)
SELECT * FROM p WHERE member_differs OR merchant_differs OR country_differs
"""


def daily_settlement_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posted totals per currency, with reversal counts."""
    return reconcile.daily_settlement_totals(table(spark, tables_dir, "card_clearings"))


def _daily_settlement_sql() -> str:
    from bankflow.jobs.silver_gold import WHITESPACE_SQL, money_sql

    return f"""
SELECT posting_date, upper(trim(currency_code, {WHITESPACE_SQL})) AS currency, count(*) AS clearings,
       sum({money_sql('posted_amount')})::DECIMAL(18,2) AS posted_total,
       count(*) FILTER (WHERE posted_amount < 0) AS reversals,
       (sum({money_sql('posted_amount')}) FILTER (WHERE posted_amount < 0))::DECIMAL(18,2) AS reversal_total
FROM card_clearings GROUP BY 1, 2
"""


DAILY_SETTLEMENT_TOTALS_SQL = _daily_settlement_sql()
