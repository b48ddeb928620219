"""Bronze ingestion runs.

``ingest`` runs one pipeline described by a ``PipelineSpec``: build the batch from feed
files, optionally keep only rows past the stored mark, stamp lineage, write the batch's
partition, check it, quarantine what cannot be typed, advance the mark and audit the run.

Retry safety without a transaction log: bronze tables are partitioned by ``_batch_id`` and
each run replaces only its own partition, so a retry with the same batch id replaces
whatever a stopped attempt left. A batch that already has a SUCCESS event is not written
again, and a batch that already stored its mark keeps its rows and only gets its missing
audit event. The mark is stored before the audit event, and both after the data, so a stop
at any point is repaired by re-running with the same batch id.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.functions.columns import card_last4, normalize_name, parse_iso_timestamp
from bankflow.operators.audit import FAILED, SUCCESS, AuditTrail, write_counted
from bankflow.operators.lineage import flatten_array, stamp_lineage, union_by_name
from bankflow.operators.marks import EPOCH_MARK, MarkStore, filter_after_mark, filter_missing_cursor
from bankflow.operators.quality import Check, NullCheck, UniquenessCheck, refuse_drift, run_report
from bankflow.session import use_utc
from bankflow.sinks.tables import ensure_schema, save_table, table_exists, write_partitions
from bankflow.sources.files import read_csv_typed, read_json_documents, read_jsonl

# Sub-folder of each feed under an input root.
FEED_FOLDERS = {
    "transactions": "transactions",
    "card_auth": "card_auth",
    "card_clearing": "card_clearing",
    "watchlist": "watchlist",
    "blocked": "blocked",
    "advisories": "advisories",
}


def feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{FEED_FOLDERS[feed]}"


@dataclass(frozen=True)
class RunSettings:
    """Identity of one run. Missing values are made at start: one clock per run, a UUID
    run id, and a batch id from the UTC clock with a run suffix so two runs in the same
    second cannot collide."""

    batch_id: str | None = None
    clock: dt.datetime | None = None
    run_id: str | None = None

    def resolve(self) -> RunSettings:
        clock = self.clock or dt.datetime.now(dt.timezone.utc)
        run_id = self.run_id or str(uuid.uuid4())
        batch = self.batch_id or f"batch-{clock.astimezone(dt.timezone.utc):%Y%m%d%H%M%S}-{run_id[:6]}"
        return RunSettings(batch, clock, run_id)


@dataclass
class OpsTables:
    """Mark store, audit trail, check results and quarantine tables of one environment."""

    spark: SparkSession
    schema: str
    marks: MarkStore = field(init=False)
    audit: AuditTrail = field(init=False)

    def __post_init__(self):
        ensure_schema(self.spark, self.schema)
        self.marks = MarkStore(self.spark, f"{self.schema}.mark_log")
        self.audit = AuditTrail(self.spark, f"{self.schema}.audit_events")

    @property
    def check_results(self) -> str:
        return f"{self.schema}.dq_results"

    def quarantine(self, pipeline_id: str) -> str:
        return f"{self.schema}.quarantine_{pipeline_id}"


@dataclass(frozen=True)
class PipelineSpec:
    """What one bronze load reads, derives, checks and where its cursor is."""

    pipeline_id: str
    source_system: str
    build: Callable[[SparkSession, str], DataFrame]
    checks: list[Check]
    cursor: str | None = None
    quarantine: Callable[[SparkSession, str], DataFrame] | None = None


@dataclass(frozen=True)
class RunResult:
    pipeline_id: str
    run_id: str
    batch_id: str
    records_processed: int
    target: str
    skipped: bool = False


class StopRun(RuntimeError):
    """Raised by a stage hook to stop a run at a stage boundary."""


def ingest(
    spark: SparkSession,
    spec: PipelineSpec,
    input_path: str,
    target: str,
    ops: OpsTables,
    run: RunSettings = RunSettings(),
    *,
    fail_on_checks: bool = False,
    on_stage: Callable[[str], None] | None = None,
) -> RunResult:
    """Run one bronze load end to end; see the module docstring for the write protocol.

    ``on_stage`` is called with ``"written"``, ``"checked"`` and ``"marked"`` after each
    step, which lets schedulers report progress and tests inject a stop. An exception
    records a FAILED audit event and is re-raised.
    """
    use_utc(spark)
    run = run.resolve()
    if ops.audit.succeeded(spec.pipeline_id, run.batch_id):
        return RunResult(spec.pipeline_id, run.run_id, run.batch_id, 0, target, skipped=True)
    marked = spec.cursor and ops.marks.has_batch(spec.pipeline_id, run.batch_id) and table_exists(spark, target)
    rows = spark.table(target).where(F.col("_batch_id") == run.batch_id).count() if marked else 0
    if rows:
        # The batch stored its mark but not its audit event. Reading again past the advanced
        # mark would replace its rows with newer ones, so keep them and only record the event.
        # A mark without rows is a rewind set by hand under this batch id, so the load goes on.
        ops.audit.append(run.run_id, spec.pipeline_id, run.batch_id, SUCCESS, rows, run.clock)
        return RunResult(spec.pipeline_id, run.run_id, run.batch_id, rows, target)
    try:
        batch = spec.build(spark, input_path)
        if spec.cursor:
            mark = ops.marks.get(spec.pipeline_id, EPOCH_MARK)
            batch = filter_after_mark(filter_missing_cursor(batch, spec.cursor), spec.cursor, mark)
        stamped = stamp_lineage(batch, spec.source_system, run.batch_id, run.clock)
        if table_exists(spark, target):
            refuse_drift(spark.table(target).schema, stamped.schema)
        extra = {"max_cursor": F.max(spec.cursor)} if spec.cursor else {}
        metrics = write_counted(stamped, lambda d: write_partitions(d, target, "_batch_id", value=run.batch_id), **extra)
        rows = int(metrics["rows"])
        _stage(on_stage, "written")

        written = spark.table(target).where(F.col("_batch_id") == run.batch_id)
        report = run_report(written, spec.checks, spec.pipeline_id, run.run_id, run.batch_id)
        save_table(report, ops.check_results, mode="append")
        if spec.quarantine is not None:
            bad = stamp_lineage(spec.quarantine(spark, input_path), spec.source_system, run.batch_id, run.clock)
            write_partitions(bad, ops.quarantine(spec.pipeline_id), "_batch_id", value=run.batch_id)
        if fail_on_checks:
            failed = spark.table(ops.check_results).where(
                (F.col("run_id") == run.run_id) & ~F.col("passed")
            ).count()
            if failed:
                raise ValueError(f"{failed} check(s) failed for batch {run.batch_id}")
        _stage(on_stage, "checked")

        if spec.cursor and metrics.get("max_cursor") is not None:
            ops.marks.set(spec.pipeline_id, metrics["max_cursor"], run.batch_id, set_at=run.clock)
        _stage(on_stage, "marked")
        ops.audit.append(run.run_id, spec.pipeline_id, run.batch_id, SUCCESS, rows, run.clock)
        return RunResult(spec.pipeline_id, run.run_id, run.batch_id, rows, target)
    except BaseException:
        ops.audit.append(run.run_id, spec.pipeline_id, run.batch_id, FAILED, None, run.clock)
        raise


def _stage(hook: Callable[[str], None] | None, name: str) -> None:
    if hook is not None:
        hook(name)


# --- feed builders -------------------------------------------------------------------------


def build_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The core-banking transaction feed from headed CSV with its declared schema."""
    return read_csv_typed(spark, path, schemas.TRANSACTION)


def read_auths(spark: SparkSession, path: str) -> DataFrame:
    return read_jsonl(spark, path, schemas.CARD_AUTH)


def bronze_auths(auths: DataFrame) -> DataFrame:
    """Authorisation records shaped for the card table: parsed time and last four digits."""
    cols = [parse_iso_timestamp("auth_ts").alias("auth_ts") if c == "auth_ts" else F.col(c) for c in auths.columns]
    return auths.select(*cols, card_last4("card_number").alias("card_number_last4"))


def build_cards(spark: SparkSession, root: str) -> DataFrame:
    """Authorisations (JSON Lines) stacked on clearings (CSV); nothing is joined."""
    auths = bronze_auths(read_auths(spark, feed_path(root, "card_auth")))
    clearings = read_csv_typed(spark, feed_path(root, "card_clearing"), schemas.CARD_CLEARING)
    stacked = union_by_name(auths, clearings)
    return stacked.select(*[f.name for f in schemas.CARD_BRONZE.fields if not f.name.startswith("_")])


def unparseable_auths(spark: SparkSession, root: str) -> DataFrame:
    """Authorisations whose auth_ts text is present but not an ISO-8601 instant."""
    auths = read_auths(spark, feed_path(root, "card_auth"))
    return auths.where(F.col("auth_ts").isNotNull() & parse_iso_timestamp("auth_ts").isNull())


def build_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Sanctions list, blocked entities and flattened advisories under one normalised name."""
    wl = read_csv_typed(spark, feed_path(root, "watchlist"), schemas.WATCHLIST)
    blocked = read_csv_typed(spark, feed_path(root, "blocked"), schemas.BLOCKED)
    docs = read_json_documents(spark, feed_path(root, "advisories"), schemas.ADVISORY_DOCUMENT)
    advisories = flatten_array(docs, "advisories")
    stacked = union_by_name(
        wl.withColumn("name_normalized", normalize_name("name")),
        blocked.withColumn("name_normalized", normalize_name("entity_name")),
        advisories.withColumn("name_normalized", normalize_name("title")),
    )
    return stacked.select(*[f.name for f in schemas.COMPLIANCE_BRONZE.fields if not f.name.startswith("_")])


TRANSACTIONS_INCREMENTAL = PipelineSpec(
    pipeline_id="core_txn",
    source_system="core_banking",
    build=build_transactions,
    checks=[NullCheck("transaction_id"), UniquenessCheck("transaction_id")],
    cursor="last_modified_ts",
)

TRANSACTIONS_FULL = PipelineSpec(
    pipeline_id="core_txn_full",
    source_system="core_banking",
    build=build_transactions,
    checks=[NullCheck("transaction_id"), UniquenessCheck("transaction_id")],
)

CARDS = PipelineSpec(
    pipeline_id="cards",
    source_system="card_processor",
    build=build_cards,
    checks=[NullCheck("member_id")],
    quarantine=unparseable_auths,
)

COMPLIANCE = PipelineSpec(
    pipeline_id="compliance",
    source_system="compliance_lists",
    build=build_compliance,
    checks=[NullCheck("name_normalized")],
)

# Bronze table of each pipeline inside the target schema.
BRONZE_TABLES = {"core_txn": "txn_core_raw", "cards": "card_auth_raw", "compliance": "ofac_watchlist_raw"}


def run_transactions_full(spark, csv_path, target, ops, run=RunSettings(), source_system="core_banking") -> RunResult:
    """Full load: every transaction row, lineage added, appended as its own batch."""
    spec = TRANSACTIONS_FULL if source_system == "core_banking" else PipelineSpec(
        "core_txn_full", source_system, build_transactions, TRANSACTIONS_FULL.checks
    )
    return ingest(spark, spec, csv_path, target, ops, run)


def run_transactions_incremental(spark, csv_path, target, ops, run=RunSettings(), **kwargs) -> RunResult:
    """Incremental load on last_modified_ts past the stored mark."""
    return ingest(spark, TRANSACTIONS_INCREMENTAL, csv_path, target, ops, run, **kwargs)


def run_cards(spark, root, target, ops, run=RunSettings(), **kwargs) -> RunResult:
    return ingest(spark, CARDS, root, target, ops, run, **kwargs)


def run_compliance(spark, root, target, ops, run=RunSettings(), **kwargs) -> RunResult:
    return ingest(spark, COMPLIANCE, root, target, ops, run, **kwargs)


SUMMARY_SCHEMA = "pipeline_id string, records_processed bigint, target string, batch_id string"


def _summary(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.pipeline_id, r.records_processed, r.target, r.batch_id) for r in results], SUMMARY_SCHEMA
    )


def run_all(
    spark: SparkSession, root: str, schema: str, run: RunSettings = RunSettings(), domain_schemas: dict[str, str] | None = None
) -> DataFrame:
    """Load all six feeds under ``root`` into the three bronze tables of ``schema``.

    ``domain_schemas`` gives loads (core_txn, cards, compliance) a schema of their own. A catalog may
    stand before any schema name. New tables, marks and audit events included, are stored in the
    session's default format (``spark.sql.sources.default``).

    One batch id and clock are shared by the three loads. Loads commit separately: if one
    fails, the earlier ones stay written and the error is raised with the pipeline named.
    """
    run = run.resolve()
    results = []
    for name in PIPELINES:
        try:
            results.append(_load(spark, name, root, schema, RunSettings(run.batch_id, run.clock, str(uuid.uuid4())), domain_schemas))
        except Exception as exc:
            raise RuntimeError(f"bronze load {name} failed after {len(results)} earlier load(s)") from exc
    return _summary(spark, results)


PIPELINES = ("core_txn", "cards", "compliance")


def _load(spark, name: str, root: str, schema: str, run: RunSettings, domain_schemas: dict[str, str] | None, on_stage=None) -> RunResult:
    """One load into its table. Marks and audit events are kept under ``schema``, whatever schema the table lies in."""
    runner, path = {
        "core_txn": (run_transactions_incremental, feed_path(root, "transactions")),
        "cards": (run_cards, root),
        "compliance": (run_compliance, root),
    }[name]
    target = f"{(domain_schemas or {}).get(name, schema)}.{BRONZE_TABLES[name]}"
    return runner(spark, path, target, OpsTables(spark, f"{schema}_ops"), run, on_stage=on_stage)


def run_one(
    spark: SparkSession, name: str, root: str, schema: str, run: RunSettings = RunSettings(), domain_schemas: dict[str, str] | None = None
) -> DataFrame:
    """Run the one named bronze load (core_txn, cards or compliance) with its own batch id.

    ``schema`` and ``domain_schemas`` mean the same as in ``run_all``. With equal values, both share tables and marks.
    """
    if name not in PIPELINES:
        raise ValueError(f"unknown pipeline {name!r}; expected one of {', '.join(PIPELINES)}")
    return _summary(spark, [_load(spark, name, root, schema, run, domain_schemas)])


def run_chain(
    spark: SparkSession,
    root: str,
    schema: str,
    clock: dt.datetime | None = None,
    domain_schemas: dict[str, str] | None = None,
    *,
    retries: int = 3,
    wait_seconds: float = 60,
    on_stage: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """The scheduled job: the three loads as a chain of tasks, each a run of its own with its own batch id.

    A task starts only after the one before it succeeded. A failed task is tried again, up to ``retries`` times, with the same
    batch id, so that no row is added twice. Tables and marks are those of ``run_all`` with equal schemas.
    ``on_stage`` is called with the pipeline and the stage that ``ingest`` reports.
    """
    results = []
    for name in PIPELINES:
        run = RunSettings(clock=clock).resolve()
        stage = None if on_stage is None else lambda reached, name=name: on_stage(name, reached)
        for attempt in range(retries + 1):
            try:
                results.append(_load(spark, name, root, schema, RunSettings(run.batch_id, run.clock, str(uuid.uuid4())), domain_schemas, stage))
                break
            except Exception as exc:
                if attempt == retries:
                    raise RuntimeError(f"bronze load {name} failed {retries + 1} times; later loads were not started") from exc
                time.sleep(wait_seconds)
    return _summary(spark, results)
