"""Jobs that apply the per-column and per-row feed operators to the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow import schemas
from bankflow.functions.columns import WHITESPACE, batch_label, card_last4, iso_text, normalize_name, parse_iso_timestamp
from bankflow.jobs._common import BATCH_ID, RUN_CLOCK, table
from bankflow.operators.lineage import flatten_array, pad_typed_null, stamp_lineage, union_by_name
from bankflow.operators.marks import filter_after_mark, filter_missing_cursor, max_cursor

# Default mark of the cursor jobs: 2025-12-15T05:00:00+05:00 is the instant 2025-12-15T00:00:00Z.
DEFAULT_MARK = "2025-12-15T05:00:00+05:00"


def card_last4_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last four characters of every authorisation's card number, full number kept."""
    auths = table(spark, tables_dir, "card_auths")
    return auths.select("event_id", "card_number", card_last4("card_number").alias("card_number_last4"))


CARD_LAST4_SQL = """
SELECT event_id, card_number,
       CASE WHEN card_number IS NULL OR card_number = '' THEN NULL ELSE right(card_number, 4) END
         AS card_number_last4
FROM card_auths
"""


def normalize_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanctions-list names trimmed of Unicode white space and upper-cased."""
    wl = table(spark, tables_dir, "watchlist_entries")
    return wl.select("watchlist_id", "name", normalize_name("name").alias("name_normalized"))


def sql_chars(chars: str) -> str:
    """A DuckDB string expression made of the given characters."""
    return " || ".join(f"chr({ord(ch)})" for ch in chars)


NORMALIZE_NAME_SQL = f"""
SELECT watchlist_id, name, upper(trim(name, {sql_chars(WHITESPACE)})) AS name_normalized
FROM watchlist_entries
"""


def parse_iso_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorisation times read from ISO-8601 text as instants (NULL when malformed)."""
    auths = table(spark, tables_dir, "card_auths")
    return auths.select("event_id", "auth_ts", parse_iso_timestamp("auth_ts").alias("auth_instant"))


def iso_instant_sql(column: str) -> str:
    """DuckDB expression reading ISO-8601 text as an instant, as ``parse_iso_timestamp`` does."""
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
    return (
        f"CASE WHEN regexp_matches({column}, '{pattern}') THEN TRY_CAST("
        f"CASE WHEN regexp_matches({column}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {column} ELSE {column} || 'Z' END"
        f" AS TIMESTAMPTZ) END"
    )


PARSE_ISO_TIMESTAMP_SQL = f"""
SELECT event_id, auth_ts, {iso_instant_sql('auth_ts')} AS auth_instant FROM card_auths
"""


def format_batch_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mark write's time as a batch label and as six-digit-fraction ISO text."""
    log = table(spark, tables_dir, "mark_log")
    return log.select(
        F.col("seq").cast("long"), "set_at", batch_label("set_at").alias("batch_label"), iso_text("set_at").alias("iso_text")
    )


FORMAT_BATCH_TIME_SQL = """
SELECT seq, set_at,
       'batch-' || strftime(timezone('UTC', set_at), '%Y%m%d%H%M%S') AS batch_label,
       strftime(timezone('UTC', set_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS iso_text
FROM mark_log
"""


def flatten_array_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per advisory of every bulletin, with the bulletin's source file."""
    docs = table(spark, tables_dir, "advisory_docs")
    return flatten_array(docs, "advisories", keep=["source_file"])


FLATTEN_ARRAY_SQL = """
SELECT source_file, a.advisory_id, a.title, a.risk_theme, a.severity
FROM (SELECT source_file, unnest(advisories) AS a FROM advisory_docs)
"""


def union_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorisations and clearings stacked by column name, missing columns NULL."""
    auths = table(spark, tables_dir, "card_auths")
    clearings = table(spark, tables_dir, "card_clearings")
    return union_by_name(auths, clearings)


UNION_BY_NAME_SQL = """
SELECT event_id, card_number, member_id, merchant_id, merchant_name, mcc, auth_amount,
       currency_code, auth_ts, country_code, is_card_present,
       NULL::VARCHAR AS clearing_id, NULL::DOUBLE AS posted_amount, NULL::DATE AS posting_date
FROM card_auths
UNION ALL
SELECT event_id, NULL, member_id, merchant_id, NULL, NULL, NULL, currency_code, NULL, country_code, NULL,
       clearing_id, posted_amount, posting_date
FROM card_clearings
"""

# Card-table columns that clearing rows lack, with their types.
CLEARING_PADDING = T.StructType(
    [
        T.StructField("card_number", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("mcc", T.StringType()),
        T.StructField("auth_amount", T.DoubleType()),
        T.StructField("auth_ts", T.TimestampType()),
        T.StructField("is_card_present", T.BooleanType()),
        T.StructField("card_number_last4", T.StringType()),
    ]
)


def pad_typed_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearing rows padded with the card table's authorisation columns as typed NULLs."""
    return pad_typed_null(table(spark, tables_dir, "card_clearings"), CLEARING_PADDING)


PAD_TYPED_NULL_SQL = """
SELECT *, NULL::VARCHAR AS card_number, NULL::VARCHAR AS merchant_name, NULL::VARCHAR AS mcc,
       NULL::DOUBLE AS auth_amount, NULL::TIMESTAMPTZ AS auth_ts, NULL::BOOLEAN AS is_card_present,
       NULL::VARCHAR AS card_number_last4
FROM card_clearings
"""


def stamp_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearings stamped with one run's clock, the card processor label and a batch id."""
    return stamp_lineage(table(spark, tables_dir, "card_clearings"), "card_processor", BATCH_ID, RUN_CLOCK)


STAMP_LINEAGE_SQL = f"""
SELECT *, TIMESTAMPTZ '{RUN_CLOCK.isoformat()}' AS _ingestion_timestamp,
       'card_processor' AS _source_system, '{BATCH_ID}' AS _batch_id
FROM card_clearings
"""


def filter_missing_cursor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that carry a load cursor."""
    return filter_missing_cursor(table(spark, tables_dir, "txn_detail"), "last_modified_ts")


FILTER_MISSING_CURSOR_SQL = "SELECT * FROM txn_detail WHERE last_modified_ts IS NOT NULL"


def filter_after_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions changed strictly after the default mark."""
    return filter_after_mark(table(spark, tables_dir, "txn_detail"), "last_modified_ts", DEFAULT_MARK)


FILTER_AFTER_MARK_SQL = (
    "SELECT * FROM txn_detail WHERE last_modified_ts > TIMESTAMPTZ '2025-12-15 00:00:00+00'"
)


def max_cursor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next mark after the default mark, and how many rows lie past it."""
    return max_cursor(table(spark, tables_dir, "txn_detail"), "last_modified_ts", "2025-12-15T00:00:00Z")


MAX_CURSOR_SQL = """
SELECT coalesce(max(last_modified_ts), TIMESTAMPTZ '2025-12-15 00:00:00+00') AS next_mark,
       count(*) AS rows_after_mark
FROM txn_detail WHERE last_modified_ts > TIMESTAMPTZ '2025-12-15 00:00:00+00'
"""

