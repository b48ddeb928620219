"""Quality jobs on the transaction and authorisation feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.functions.columns import parse_iso_timestamp
from bankflow.jobs._common import BATCH_ID, RUN_ID, table
from bankflow.operators.quality import (
    NullCheck,
    RangeCheck,
    Rule,
    UniquenessCheck,
    approx_uniqueness,
    check_trend,
    null_check,
    profile_columns,
    range_check,
    rule_failure_counts,
    run_report,
    schema_drift,
    tag_rule_failures,
    uniqueness_check,
)
from bankflow.session import unique_name
from bankflow.sinks.tables import save_table

AMOUNT_LOW, AMOUNT_HIGH = 1.00, 25000.00


def dq_null_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL transaction ids over the whole transaction feed."""
    return null_check(table(spark, tables_dir, "txn_detail"), "transaction_id")


DQ_NULL_CHECK_SQL = """
SELECT 'null_check' AS check_name, 'transaction_id' AS field_name, n = 0 AS passed, n AS violations,
       'transaction_id: ' || n || ' null(s)' AS details
FROM (SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS n FROM txn_detail)
"""


def dq_uniqueness_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows of transaction_id (NULL counted as one value)."""
    return uniqueness_check(table(spark, tables_dir, "txn_detail"), "transaction_id")


DQ_UNIQUENESS_CHECK_SQL = """
SELECT 'uniqueness_check' AS check_name, 'transaction_id' AS field_name, n = 0 AS passed, n AS violations,
       'transaction_id: ' || n || ' duplicate(s)' AS details
FROM (SELECT count(*) - count(DISTINCT coalesce(transaction_id, chr(0) || 'null')) AS n FROM txn_detail)
"""


def dq_range_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction amounts outside 1.00 to 25000.00 inclusive."""
    return range_check(table(spark, tables_dir, "txn_detail"), "amount", AMOUNT_LOW, AMOUNT_HIGH)


DQ_RANGE_CHECK_SQL = """
SELECT 'range_check' AS check_name, 'amount' AS field_name, n = 0 AS passed, n AS violations,
       'amount: ' || n || ' out-of-range value(s)' AS details
FROM (SELECT count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)
                              AND (amount < 1.0 OR amount > 25000.0)) AS n FROM txn_detail)
"""

BATCH_CHECKS = [NullCheck("transaction_id"), UniquenessCheck("transaction_id"), RangeCheck("amount", AMOUNT_LOW, AMOUNT_HIGH)]


def dq_run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run's check outcomes, recorded in a check-results table and returned."""
    batch = table(spark, tables_dir, "txn_detail").where(F.col("last_modified_ts").isNotNull())
    report = run_report(batch, BATCH_CHECKS, "core_txn", RUN_ID, BATCH_ID)
    target = f"{unique_name('ops')}.dq_results"
    save_table(report, target, mode="append")
    return spark.table(target)


DQ_RUN_REPORT_SQL = f"""
WITH b AS (SELECT * FROM txn_detail WHERE last_modified_ts IS NOT NULL),
m AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE transaction_id IS NULL) AS nulls,
             count(*) - count(DISTINCT coalesce(transaction_id, chr(0) || 'null')) AS dups,
             count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)
                              AND (amount < 1.0 OR amount > 25000.0)) AS oor FROM b)
SELECT 'core_txn' AS pipeline_id, '{RUN_ID}' AS run_id, '{BATCH_ID}' AS batch_id, rows AS records_processed,
       c.check_name, c.field_name, c.n = 0 AS passed, c.n AS violations, c.details
FROM m, LATERAL (VALUES ('null_check', 'transaction_id', nulls, 'transaction_id: ' || nulls || ' null(s)'),
                        ('uniqueness_check', 'transaction_id', dups, 'transaction_id: ' || dups || ' duplicate(s)'),
                        ('range_check', 'amount', oor, 'amount: ' || oor || ' out-of-range value(s)'))
     AS c(check_name, field_name, n, details)
"""

KNOWN_TYPES = ["DEBIT", "CREDIT", "ATM", "ACH", "WIRE", "CASH_DEPOSIT"]


def transaction_rules() -> list[Rule]:
    """The transaction feed's row rules, in reporting order."""
    amount = F.col("amount")
    currency = F.col("currency_code")
    return [
        Rule("id_present", F.col("transaction_id").isNotNull()),
        Rule("cursor_present", F.col("last_modified_ts").isNotNull()),
        Rule("amount_range", amount.isNotNull() & ~F.isnan(amount) & amount.between(1.0, 250000.0)),
        Rule("known_type", F.col("transaction_type").isin(KNOWN_TYPES)),
        Rule("currency_iso", currency.isNull() | currency.rlike(r"^[A-Z]{3}\z")),
    ]


def dq_rules_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route transactions breaking any rule to a quarantine table, the rest to a clean table.

    One tagging pass; the quarantine and clean tables are written from it, and one
    check-result row per rule records its failure count.
    """
    rules = transaction_rules()
    tagged = tag_rule_failures(table(spark, tables_dir, "txn_detail"), rules)
    schema = unique_name("quality")
    save_table(tagged.where(F.size("failed_rules") > 0), f"{schema}.txn_quarantine")
    save_table(tagged.where(F.size("failed_rules") == 0).drop("failed_rules"), f"{schema}.txn_clean")
    save_table(rule_failure_counts(spark.table(f"{schema}.txn_quarantine"), rules), f"{schema}.rule_results")
    return spark.table(f"{schema}.txn_quarantine")


DQ_RULES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN transaction_id IS NULL THEN 'id_present' END,
      CASE WHEN last_modified_ts IS NULL THEN 'cursor_present' END,
      CASE WHEN amount IS NULL OR isnan(amount) OR amount < 1 OR amount > 250000 THEN 'amount_range' END,
      CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('DEBIT','CREDIT','ATM','ACH','WIRE','CASH_DEPOSIT')
           THEN 'known_type' END,
      CASE WHEN currency_code IS NOT NULL AND NOT regexp_full_match(currency_code, '[A-Z]{3}') THEN 'currency_iso' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM txn_detail)
WHERE len(failed_rules) > 0
"""


def malformed_auth_reasons(auths: DataFrame) -> DataFrame:
    """Authorisations with a ``reason`` column: NULL when loadable, else why not."""
    bad_ts = F.col("auth_ts").isNotNull() & parse_iso_timestamp("auth_ts").isNull()
    amount = F.col("auth_amount")
    bad_amount = amount.isNotNull() & (F.isnan(amount) | (amount < 0))
    reason = F.concat_ws(",", F.when(bad_ts, F.lit("bad_timestamp")), F.when(bad_amount, F.lit("bad_amount")))
    return auths.withColumn("reason", F.when(reason != "", reason))


def quarantine_malformed_auths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split authorisations into a loadable table and a quarantine of untypable records."""
    tagged = malformed_auth_reasons(table(spark, tables_dir, "card_auths"))
    schema = unique_name("quality")
    save_table(tagged.where(F.col("reason").isNotNull()).select("event_id", "auth_ts", "auth_amount", "reason"),
               f"{schema}.auth_quarantine")
    save_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{schema}.auth_loadable")
    return spark.table(f"{schema}.auth_quarantine")


def profile_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every transaction column."""
    return profile_columns(table(spark, tables_dir, "txn_detail"))


def schema_drift_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearings compared column by column with the authorisation table they would load into."""
    target = table(spark, tables_dir, "card_auths").withColumn("auth_ts", F.col("auth_ts").cast("timestamp")).schema
    batch = table(spark, tables_dir, "card_clearings").schema
    return schema_drift(spark, target, batch)


def dq_uniqueness_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated duplicates of transaction_id and authorisation event_id."""
    txn = approx_uniqueness(table(spark, tables_dir, "txn_detail"), "txn_detail", "transaction_id")
    auth = approx_uniqueness(table(spark, tables_dir, "card_auths"), "card_auths", "event_id")
    return txn.unionByName(auth)


def _quarantine_sql() -> str:
    from bankflow.jobs.feed_functions import iso_instant_sql

    return f"""
SELECT event_id, auth_ts, auth_amount, reason FROM (
  SELECT *, concat_ws(',',
           CASE WHEN auth_ts IS NOT NULL AND {iso_instant_sql('auth_ts')} IS NULL THEN 'bad_timestamp' END,
           CASE WHEN auth_amount IS NOT NULL AND (isnan(auth_amount) OR auth_amount < 0) THEN 'bad_amount' END)
         AS reason
  FROM card_auths)
WHERE reason <> ''
"""


QUARANTINE_MALFORMED_AUTHS_SQL = _quarantine_sql()

SCHEMA_DRIFT_CHECK_SQL = """
SELECT * FROM (VALUES
  ('event_id', 'string', 'string', 'same'), ('card_number', 'string', NULL, 'missing'),
  ('member_id', 'string', 'string', 'same'), ('merchant_id', 'string', 'string', 'same'),
  ('merchant_name', 'string', NULL, 'missing'), ('mcc', 'string', NULL, 'missing'),
  ('auth_amount', 'double', NULL, 'missing'), ('currency_code', 'string', 'string', 'same'),
  ('auth_ts', 'timestamp', NULL, 'missing'), ('country_code', 'string', 'string', 'same'),
  ('is_card_present', 'boolean', NULL, 'missing'), ('clearing_id', NULL, 'string', 'added'),
  ('posted_amount', NULL, 'double', 'added'), ('posting_date', NULL, 'date', 'added'))
  AS t(column_name, target_type, batch_type, change)
"""


def check_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every check from run to run, and where it starts to fail."""
    return check_trend(table(spark, tables_dir, "check_results"))


CHECK_TREND_SQL = """
WITH runs AS (
  SELECT * FROM check_results
  QUALIFY row_number() OVER (PARTITION BY pipeline_id, check_name, field_name, run_id ORDER BY seq DESC) = 1),
seen AS (
  SELECT *, last_value(violations IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_violations,
         count(*) FILTER (violations = 0) OVER w AS passes
  FROM runs WINDOW w AS (PARTITION BY pipeline_id, check_name, field_name ORDER BY seq))
SELECT pipeline_id, check_name, field_name, run_id, batch_id, checked_at, violations, previous_violations,
       coalesce(violations > 0, false) AND coalesce(previous_violations, 0) = 0 AS started_failing,
       count(*) FILTER (violations > 0) OVER (PARTITION BY pipeline_id, check_name, field_name, passes ORDER BY seq) AS failing_runs
FROM seen
"""
