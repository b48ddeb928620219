"""Jobs over the mark log and the audit events, and run-level measurements."""

from __future__ import annotations


import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bankflow.jobs._common import RUN_CLOCK, RUN_ID, table
from bankflow.jobs.feed_functions import iso_instant_sql
from bankflow.operators.audit import SUCCESS, AuditTrail, write_counted
from bankflow.operators.marks import MarkStore, lookup_marks, mark_rewinds
from bankflow.operators.ops_reports import late_arrival_report, load_health, run_outcomes_daily, run_volume_change
from bankflow.session import unique_name
from bankflow.sinks.tables import save_table

LOOKUP_PIPELINES = ["core_txn", "card_auth", "compliance_lists", "card_clearing"]


def mark_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current mark of four pipelines, or the epoch default when one has none."""
    return lookup_marks(table(spark, tables_dir, "mark_log"), LOOKUP_PIPELINES)


MARK_LOOKUP_SQL = f"""
WITH asked(pipeline_id) AS (VALUES ('core_txn'), ('card_auth'), ('compliance_lists'), ('card_clearing')),
cur AS (SELECT pipeline_id, arg_max(watermark_value, seq) AS v FROM mark_log GROUP BY pipeline_id),
j AS (SELECT a.pipeline_id, coalesce(c.v, '1970-01-01T00:00:00Z') AS watermark_value, c.v IS NOT NULL AS found
      FROM asked a LEFT JOIN cur c USING (pipeline_id))
SELECT pipeline_id, watermark_value, found, {iso_instant_sql('watermark_value')} AS mark_instant FROM j
"""


def mark_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the mark log into a store, write three marks (one a rewind), return current state."""
    store = MarkStore(spark, f"{unique_name('ops')}.mark_log")
    store.copy_from(table(spark, tables_dir, "mark_log"))
    store.set("core_txn", "2026-01-02T00:00:00Z", "B1", set_at=RUN_CLOCK)
    store.set("card_clearing", "2025-12-31T23:00:00Z", "B2", set_at=RUN_CLOCK)
    store.set("core_txn", "2025-12-01T00:00:00Z", "B3", set_at=RUN_CLOCK)
    return store.current().select("pipeline_id", "watermark_value", "batch_id")


MARK_UPSERT_SQL = """
WITH log AS (
  SELECT seq, pipeline_id, watermark_value, batch_id FROM mark_log
  UNION ALL SELECT (SELECT max(seq) FROM mark_log) + 1, 'core_txn', '2026-01-02T00:00:00Z', 'B1'
  UNION ALL SELECT (SELECT max(seq) FROM mark_log) + 2, 'card_clearing', '2025-12-31T23:00:00Z', 'B2'
  UNION ALL SELECT (SELECT max(seq) FROM mark_log) + 3, 'core_txn', '2025-12-01T00:00:00Z', 'B3')
SELECT pipeline_id, arg_max(watermark_value, seq) AS watermark_value, arg_max(batch_id, seq) AS batch_id
FROM log GROUP BY pipeline_id
"""


def mark_rewinds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark writes that moved a pipeline's mark backwards."""
    return mark_rewinds(table(spark, tables_dir, "mark_log"))


MARK_REWINDS_SQL = f"""
WITH p AS (SELECT pipeline_id, seq, batch_id, {iso_instant_sql('watermark_value')} AS new_mark FROM mark_log),
q AS (SELECT *, lag(new_mark) OVER (PARTITION BY pipeline_id ORDER BY seq) AS previous_mark
      FROM p WHERE new_mark IS NOT NULL)
SELECT pipeline_id, seq, batch_id, previous_mark, new_mark,
       CAST(floor((epoch_us(previous_mark) - epoch_us(new_mark)) / 1000000) AS BIGINT) AS rewind_seconds
FROM q WHERE new_mark < previous_mark
"""


def audit_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the audit events, load the clearings as one run, and append that run's event."""
    schema = unique_name("ops")
    trail = AuditTrail(spark, f"{schema}.audit_events")
    trail.copy_from(table(spark, tables_dir, "audit_events"))
    clearings = table(spark, tables_dir, "card_clearings")
    batch = "batch-20260102030405-clr"
    try:
        metrics = write_counted(clearings, lambda d: save_table(d, f"{schema}.card_clearings_raw"))
        trail.append(RUN_ID, "card_clearing", batch, SUCCESS, metrics["rows"], RUN_CLOCK)
    except Exception:
        trail.append(RUN_ID, "card_clearing", batch, "FAILED", None, RUN_CLOCK)
        raise
    return trail.events()


AUDIT_APPEND_SQL = f"""
SELECT run_id, pipeline_id, batch_id, status, records_processed, ts FROM audit_events
UNION ALL
SELECT '{RUN_ID}', 'card_clearing', 'batch-20260102030405-clr', 'SUCCESS', (SELECT count(*) FROM card_clearings),
       TIMESTAMPTZ '{RUN_CLOCK.isoformat()}'
"""


def count_processed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored by a write of all authorisations, counted during the write itself."""
    target = f"{unique_name('bronze')}.card_auth_raw"
    metrics = write_counted(table(spark, tables_dir, "card_auths"), lambda d: save_table(d, target))
    return spark.createDataFrame([(int(metrics["rows"]),)], "records_processed bigint")


COUNT_PROCESSED_SQL = "SELECT count(*) AS records_processed FROM card_auths"


def run_volume_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful runs compared with the same pipeline's previous successful run."""
    return run_volume_change(table(spark, tables_dir, "audit_events"))


RUN_VOLUME_CHANGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM audit_events WHERE upper(trim(status)) = 'SUCCESS'),
l AS (SELECT pipeline_id, run_id, ts, records_processed,
             lag(records_processed) OVER (PARTITION BY pipeline_id ORDER BY ts, run_id) AS previous_records FROM e)
SELECT *, CASE WHEN previous_records IS NULL OR records_processed IS NULL OR previous_records = 0 THEN NULL
               ELSE records_processed / previous_records - 1 END AS change_ratio,
       coalesce(abs(CASE WHEN previous_records IS NULL OR records_processed IS NULL OR previous_records = 0 THEN NULL
               ELSE records_processed / previous_records - 1 END) > 0.5, false) OR coalesce(records_processed = 0, false)
         AS flagged
FROM l
"""


def run_outcomes_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run attempts per pipeline and day."""
    return run_outcomes_daily(table(spark, tables_dir, "audit_events"))


RUN_OUTCOMES_DAILY_SQL = """
WITH e AS (SELECT DISTINCT run_id, pipeline_id, batch_id, upper(trim(status)) AS st, records_processed,
                  CAST(timezone('UTC', ts) AS DATE) AS run_date FROM audit_events),
b AS (SELECT pipeline_id, run_date, batch_id, count(*) AS attempts,
             count(*) FILTER (WHERE st = 'SUCCESS') AS successes, count(*) FILTER (WHERE st = 'FAILED') AS failures,
             sum(records_processed) FILTER (WHERE st = 'SUCCESS') AS rows_loaded
      FROM e GROUP BY ALL)
SELECT pipeline_id, run_date, sum(attempts)::BIGINT AS attempts, sum(successes)::BIGINT AS successes,
       sum(failures)::BIGINT AS failures, count(*) AS batches,
       count(*) FILTER (WHERE attempts > 1) AS retried_batches, coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded
FROM b GROUP BY ALL
"""


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late transactions reach the feed, by arrival day and lateness bucket."""
    return late_arrival_report(table(spark, tables_dir, "txn_detail"))


LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', last_modified_ts) AS DATE) AS arrival_date,
                  epoch_us(last_modified_ts) - epoch_us(transaction_timestamp) AS lag
           FROM txn_detail WHERE last_modified_ts IS NOT NULL)
SELECT arrival_date,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 3600000000 THEN 'on_time'
            WHEN lag <= 86400000000 THEN 'same_day' WHEN lag <= 604800000000 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS row_count, max(trunc(lag / 1000000))::BIGINT AS max_lag_seconds
FROM t GROUP BY ALL
"""


def sink_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append November's clearings, then December's, to a table in a new layer schema."""
    from pyspark.sql import functions as F

    clearings = table(spark, tables_dir, "card_clearings")
    month = F.date_format("posting_date", "yyyy-MM")
    target = f"{unique_name('bronze_cards')}.card_clearing_raw"
    save_table(clearings.where(month == "2025-11"), target, mode="append")
    save_table(clearings.where(month == "2025-12"), target, mode="append")
    return spark.table(target)


SINK_TABLE_SQL = """
SELECT * FROM card_clearings WHERE strftime(posting_date, '%Y-%m') IN ('2025-11', '2025-12')
"""


def sink_table_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write two batches into a table partitioned by _batch_id, then replace the second."""
    from pyspark.sql import functions as F

    from bankflow.sinks.tables import write_partitions

    txn = table(spark, tables_dir, "txn_detail")
    cutoff = F.lit(dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))
    batch = F.when(F.col("last_modified_ts") < cutoff, F.lit("B1")).otherwise(F.lit("B2"))
    tagged = txn.withColumn("_batch_id", batch)
    target = f"{unique_name('bronze_banking')}.txn_core_raw"
    write_partitions(tagged.where(F.col("_batch_id") == "B1"), target, "_batch_id")
    write_partitions(tagged.where(F.col("_batch_id") == "B2"), target, "_batch_id")
    write_partitions(tagged.where(F.col("_batch_id") == "B2"), target, "_batch_id")
    return spark.table(target)


SINK_TABLE_PARTITIONED_SQL = """
SELECT *, CASE WHEN last_modified_ts < TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN 'B1' ELSE 'B2' END AS _batch_id
FROM txn_detail
"""


def sink_jsonl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clearings as JSON Lines twice into one folder and read the folder back."""
    from bankflow import schemas
    from bankflow.session import scratch_dir
    from bankflow.sinks.tables import write_jsonl
    from bankflow.sources.files import read_jsonl

    clearings = table(spark, tables_dir, "card_clearings")
    folder = scratch_dir(spark, "jsonl")
    write_jsonl(clearings, folder)
    write_jsonl(clearings, folder)
    return read_jsonl(spark, folder, schemas.CARD_CLEARING)


SINK_JSONL_SQL = "SELECT * FROM card_clearings"


def load_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's mark, last success, failures since then and failing checks."""
    return load_health(*[table(spark, tables_dir, name) for name in ("mark_log", "audit_events", "check_results")])


LOAD_HEALTH_SQL = f"""
WITH feeds AS (SELECT pipeline_id FROM mark_log UNION SELECT pipeline_id FROM audit_events),
named AS (SELECT pipeline_id, CASE WHEN pipeline_id IN ('card_auth', 'card_clearing') THEN 'cards'
                                   WHEN pipeline_id = 'compliance_lists' THEN 'compliance' ELSE pipeline_id END AS load_name FROM feeds),
marks AS (SELECT pipeline_id, arg_max(watermark_value, seq) AS mark FROM mark_log GROUP BY 1),
ok AS (SELECT pipeline_id, max(ts) AS last_success FROM audit_events WHERE upper(trim(status)) = 'SUCCESS' GROUP BY 1),
latest AS (SELECT pipeline_id, arg_max(violations, seq) AS violations FROM check_results WHERE violations IS NOT NULL
           GROUP BY pipeline_id, check_name, field_name)
SELECT n.pipeline_id, n.load_name, {iso_instant_sql('m.mark')} AS mark_instant, o.last_success,
       (SELECT count(DISTINCT e.run_id) FROM audit_events e WHERE e.pipeline_id = n.pipeline_id AND upper(trim(e.status)) = 'FAILED'
          AND (o.last_success IS NULL OR e.ts > o.last_success)) AS failed_runs,
       (SELECT count(*) FROM latest l WHERE l.pipeline_id = n.load_name AND l.violations > 0) AS failing_checks
FROM named n LEFT JOIN marks m USING (pipeline_id) LEFT JOIN ok o USING (pipeline_id)
"""
