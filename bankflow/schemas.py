"""Declared schemas of the six feeds, the bronze tables and the operations tables.

Feeds are read with these schemas rather than by inference, so identifiers keep their
leading zeros and every read costs one pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, B, L, DT = T.StringType(), T.DoubleType(), T.TimestampType(), T.BooleanType(), T.LongType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSACTION = _struct(
    ("transaction_id", S), ("account_id", S), ("member_id", S), ("transaction_timestamp", TS),
    ("transaction_type", S), ("amount", D), ("currency_code", S), ("description", S),
    ("channel", S), ("country_code", S), ("last_modified_ts", TS),
)

CARD_AUTH = _struct(
    ("event_id", S), ("card_number", S), ("member_id", S), ("merchant_id", S),
    ("merchant_name", S), ("mcc", S), ("auth_amount", D), ("currency_code", S),
    ("auth_ts", S), ("country_code", S), ("is_card_present", B),
)

CARD_CLEARING = _struct(
    ("clearing_id", S), ("event_id", S), ("member_id", S), ("posted_amount", D),
    ("currency_code", S), ("posting_date", DT), ("merchant_id", S), ("country_code", S),
)

WATCHLIST = _struct(
    ("watchlist_id", S), ("name", S), ("alias", S), ("country", S), ("program", S), ("added_date", DT),
)

BLOCKED = _struct(("entity_id", S), ("entity_name", S), ("reason", S), ("status", S))

ACCOUNT_BALANCE = _struct(("snapshot_id", L), ("account_id", S), ("member_id", S), ("balance_date", DT), ("balance", D))

ADVISORY = _struct(("advisory_id", S), ("title", S), ("risk_theme", S), ("severity", S))

ADVISORY_DOCUMENT = _struct(("generated_at", TS), ("advisories", T.ArrayType(ADVISORY, True)))

LINEAGE = _struct(("_ingestion_timestamp", TS), ("_source_system", S), ("_batch_id", S))

TRANSACTION_BRONZE = T.StructType(TRANSACTION.fields + LINEAGE.fields)

CARD_BRONZE = T.StructType(
    [f if f.name != "auth_ts" else T.StructField("auth_ts", TS, True) for f in CARD_AUTH.fields]
    + _struct(("card_number_last4", S), ("clearing_id", S), ("posted_amount", D), ("posting_date", DT)).fields
    + LINEAGE.fields
)

COMPLIANCE_BRONZE = T.StructType(
    WATCHLIST.fields
    + [T.StructField("name_normalized", S, True)]
    + BLOCKED.fields
    + ADVISORY.fields
    + LINEAGE.fields
)

MARK_LOG = _struct(
    ("seq", L), ("pipeline_id", S), ("watermark_value", S), ("batch_id", S), ("set_at", TS),
)

AUDIT_EVENT = _struct(
    ("run_id", S), ("pipeline_id", S), ("batch_id", S), ("status", S), ("records_processed", L), ("ts", TS),
)

CHECK_RESULT = _struct(
    ("check_name", S), ("field_name", S), ("passed", B), ("violations", L), ("details", S),
)

RUN_CHECK_RESULT = T.StructType(
    _struct(("pipeline_id", S), ("run_id", S), ("batch_id", S), ("records_processed", L)).fields
    + CHECK_RESULT.fields
)

# Landing-table name of each feed in a folder of Parquet tables.
FEED_TABLES = {
    "transactions": "txn_detail",
    "card_auth": "card_auths",
    "card_clearing": "card_clearings",
    "watchlist": "watchlist_entries",
    "blocked": "blocked_entities",
    "advisories": "advisory_docs",
}
