"""Each job with reference SQL returns the same rows as DuckDB on the landing tables."""

from __future__ import annotations

import pytest

from bankflow.jobs import feed_functions as ff
from bankflow.jobs import quality as q
from bankflow.jobs.operations import LOAD_HEALTH_SQL, load_health_job
from tests.oracle import assert_same_rows

CASES = [
    (ff.card_last4_job, ff.CARD_LAST4_SQL),
    (ff.normalize_name_job, ff.NORMALIZE_NAME_SQL),
    (ff.parse_iso_timestamp_job, ff.PARSE_ISO_TIMESTAMP_SQL),
    (ff.format_batch_time_job, ff.FORMAT_BATCH_TIME_SQL),
    (ff.flatten_array_job, ff.FLATTEN_ARRAY_SQL),
    (ff.union_by_name_job, ff.UNION_BY_NAME_SQL),
    (ff.pad_typed_null_job, ff.PAD_TYPED_NULL_SQL),
    (ff.stamp_lineage_job, ff.STAMP_LINEAGE_SQL),
    (ff.filter_missing_cursor_job, ff.FILTER_MISSING_CURSOR_SQL),
    (ff.filter_after_mark_job, ff.FILTER_AFTER_MARK_SQL),
    (ff.max_cursor_job, ff.MAX_CURSOR_SQL),
    (q.dq_null_check_job, q.DQ_NULL_CHECK_SQL),
    (q.dq_uniqueness_check_job, q.DQ_UNIQUENESS_CHECK_SQL),
    (q.dq_range_check_job, q.DQ_RANGE_CHECK_SQL),
    (q.dq_run_report_job, q.DQ_RUN_REPORT_SQL),
    (q.dq_rules_quarantine_job, q.DQ_RULES_QUARANTINE_SQL),
    (q.quarantine_malformed_auths_job, q.QUARANTINE_MALFORMED_AUTHS_SQL),
    (q.schema_drift_check_job, q.SCHEMA_DRIFT_CHECK_SQL),
    (q.check_trend_job, q.CHECK_TREND_SQL),
    (load_health_job, LOAD_HEALTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)

from bankflow.jobs import operations as ops

OPS_CASES = [
    (ops.mark_lookup_job, ops.MARK_LOOKUP_SQL),
    (ops.mark_upsert_job, ops.MARK_UPSERT_SQL),
    (ops.mark_rewinds_job, ops.MARK_REWINDS_SQL),
    (ops.audit_append_job, ops.AUDIT_APPEND_SQL),
    (ops.count_processed_job, ops.COUNT_PROCESSED_SQL),
    (ops.run_volume_change_job, ops.RUN_VOLUME_CHANGE_SQL),
    (ops.run_outcomes_daily_job, ops.RUN_OUTCOMES_DAILY_SQL),
    (ops.late_arrival_report_job, ops.LATE_ARRIVAL_REPORT_SQL),
    (ops.sink_table_job, ops.SINK_TABLE_SQL),
    (ops.sink_table_partitioned_job, ops.SINK_TABLE_PARTITIONED_SQL),
    (ops.sink_jsonl_job, ops.SINK_JSONL_SQL),
]


@pytest.mark.parametrize("job,sql", OPS_CASES, ids=[c[0].__name__ for c in OPS_CASES])
def test_operations_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)

from bankflow.jobs import analytics as an
from bankflow.jobs import fraud as fr

SIGNAL_CASES = [
    (fr.velocity_features_job, fr.VELOCITY_FEATURES_SQL),
    (fr.card_testing_bursts_job, fr.CARD_TESTING_BURSTS_SQL),
    (fr.geo_velocity_conflict_job, fr.GEO_VELOCITY_CONFLICT_SQL),
    (fr.rapid_atm_withdrawals_job, fr.RAPID_ATM_WITHDRAWALS_SQL),
    (fr.ctr_daily_cash_job, fr.CTR_DAILY_CASH_SQL),
    (fr.structuring_detection_job, fr.STRUCTURING_DETECTION_SQL),
    (fr.merchant_screening_job, fr.MERCHANT_SCREENING_SQL),
    (fr.shared_card_members_job, fr.SHARED_CARD_MEMBERS_SQL),
    (an.top_merchants_by_spend_job, an.TOP_MERCHANTS_BY_SPEND_SQL),
    (an.heavy_hitter_merchants_job, an.HEAVY_HITTER_MERCHANTS_SQL),
    (an.masked_card_view_job, an.MASKED_CARD_VIEW_SQL),
    (an.row_filtered_view_job, an.ROW_FILTERED_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", SIGNAL_CASES, ids=[c[0].__name__ for c in SIGNAL_CASES])
def test_signal_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
