"""Loads of account balances, which a service hands out in numbered pages.

One-pass loads and the stream share one position, the number of the next page to load, kept in the mark log. A load's
batch id names the page it starts at, and it replaces only its own partition. So a load that stopped before it stored its position is
written over by the next one, whichever way that one reads, and pages before the position are never added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankflow import schemas
from bankflow.operators.audit import FAILED, SUCCESS, write_counted
from bankflow.operators.lineage import stamp_lineage
from bankflow.operators.quality import NullCheck, run_report
from bankflow.plans.ingest import OpsTables, RunSettings
from bankflow.session import use_utc
from bankflow.sinks.tables import save_table, write_partitions
from bankflow.sources.pages import PAGES_PER_TASK, register_pages

PIPELINE = "balances"
CHECKS = [NullCheck("account_id")]


def store_pages(pages: DataFrame, target: str, ops: OpsTables, run: RunSettings = RunSettings(), source_system: str = "core_banking") -> int:
    """Add the records of ``pages`` from the stored position on to ``target`` and return how many there were.

    Records that don't fit the declared columns fail the load. The batch is checked, its check results and an audit event are
    recorded, and the position moves last.
    """
    first = int(ops.marks.get(PIPELINE, "0"))
    run = RunSettings(f"{PIPELINE}-page-{first:010d}", run.clock, run.run_id).resolve()
    try:
        record = F.from_json("record", schemas.ACCOUNT_BALANCE, {"mode": "FAILFAST"})
        typed = pages.where(F.col("page") >= first).select("page", record.alias("r")).select("page", "r.*")
        stamped = stamp_lineage(typed, source_system, run.batch_id, run.clock)
        written = write_counted(stamped, lambda rows: write_partitions(rows.drop("page"), target, "_batch_id", value=run.batch_id), last=F.max("page"))
        # A stream writes from a session of its own, so the caller's has to look again.
        ops.spark.catalog.refreshTable(target)
        batch = ops.spark.table(target).where(F.col("_batch_id") == run.batch_id)
        save_table(run_report(batch, CHECKS, PIPELINE, run.run_id, run.batch_id), ops.check_results, mode="append")
        ops.audit.append(run.run_id, PIPELINE, run.batch_id, SUCCESS, written["rows"], run.clock)
        if written["rows"]:
            ops.marks.set_text(PIPELINE, str(written["last"] + 1), run.batch_id, set_at=run.clock)
        return written["rows"]
    except Exception:
        ops.audit.append(run.run_id, PIPELINE, run.batch_id, FAILED, None, run.clock)
        raise


def load_balances(spark: SparkSession, feed: str, target: str, ops: OpsTables, run: RunSettings = RunSettings(), *, pages_per_task: int = PAGES_PER_TASK) -> int:
    """Load every page that ``feed`` holds beyond the stored position, in one pass."""
    use_utc(spark)
    register_pages(spark)
    reader = spark.read.format("numbered_pages").options(firstPage=ops.marks.get(PIPELINE, "0"), pagesPerTask=pages_per_task)
    return store_pages(reader.load(feed), target, ops, run)


def start_balance_stream(spark: SparkSession, feed: str, target: str, ops: OpsTables, checkpoint: str, *, pages_per_task: int = PAGES_PER_TASK, available_now: bool = True) -> StreamingQuery:
    """Go on from the stored position as pages arrive.

    ``available_now`` loads the present pages and stops. After a run that failed, it finishes that run's pages, and the next one loads those after them.
    """
    use_utc(spark)
    register_pages(spark)
    reader = spark.readStream.format("numbered_pages").options(firstPage=ops.marks.get(PIPELINE, "0"), pagesPerTask=pages_per_task)

    def write_batch(pages: DataFrame, _: int) -> None:
        store_pages(pages, target, ops)

    writer = reader.load(feed).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()
