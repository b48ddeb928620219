"""Bringing silver and gold up to date with the bronze transactions that changed.

Changed transaction ids travel through the layers. Their latest versions are worked out anew, and the dates on
which they stand or stood are the only partitions of the silver and gold tables that are written again. Members' activity is
kept as one small summary per bronze batch, from which the member dimension is added up. After each refresh every table equals what a
full rebuild from bronze would give.

Tables of a ``schema``: bronze_transactions, silver_transactions_clean, member_dimension, date_dimension, transaction_fact,
daily_member_summary and ctr_daily_cash. Beside them lies the layers' own record, member_activity. All writes replace whole partitions, so
a stopped refresh is mended by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.functions.columns import card_key, clean_code, parse_iso_timestamp, utc_date
from bankflow.operators import fraud, gold, silver
from bankflow.operators.audit import SUCCESS
from bankflow.operators.lineage import stamp_lineage
from bankflow.plans.ingest import TRANSACTIONS_INCREMENTAL, OpsTables, RunSettings
from bankflow.session import materialize, use_utc
from bankflow.sinks.tables import save_table, table_exists, write_partitions

BRONZE = "bronze_transactions"
PIPELINE = "lakehouse_refresh"
WITHDRAWN = "WITHDRAWN"


@dataclass(frozen=True)
class TableChange:
    """A table after a refresh: its rows, and how many of them differ from every row it held before."""

    table_name: str
    rows: int
    rows_changed: int


def transaction_activity(txn: DataFrame) -> DataFrame:
    """Members' accounts and countries in some transactions: ``member_id, kind, value, n, first_seen, last_seen``."""
    rows = txn.where(F.col("member_id").isNotNull())
    time = F.col("transaction_timestamp")
    accounts = rows.groupBy("member_id", F.lit("account").alias("kind"), F.col("account_id").alias("value"))
    countries = rows.groupBy("member_id", F.lit("country").alias("kind"), clean_code("country_code").alias("value"))
    return accounts.agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("first_seen"), F.max(time).alias("last_seen")).unionByName(
        countries.agg(F.count(F.lit(1)).alias("n")), allowMissingColumns=True
    )


def card_activity(auths: DataFrame) -> DataFrame:
    """Members' cards in some authorisations, in the form of ``transaction_activity``."""
    rows = auths.where(F.col("member_id").isNotNull()).withColumn("time", parse_iso_timestamp("auth_ts"))
    cards = rows.groupBy("member_id", F.lit("card").alias("kind"), card_key("card_number").alias("value"))
    return cards.agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))


def members_from_activity(activity: DataFrame) -> DataFrame:
    """The member dimension, added up from the activity of all batches."""
    known = activity.groupBy("member_id", "kind", "value").agg(F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    has = lambda kind: (F.col("kind") == kind) & F.col("value").isNotNull()
    country = F.min(F.when(has("country"), F.struct((-F.col("n")).alias("n"), F.col("value"))))
    return known.groupBy("member_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count_if(has("account")).alias("account_count"), F.count_if(has("card")).alias("card_count"), country["value"].alias("home_country"),
    )


def _rows_changed(new: DataFrame, before: DataFrame) -> int:
    """How many rows of ``new`` have no equal in ``before``, copies counted. Rows are compared by two 64-bit hashes, so only these are shuffled."""
    columns = [F.col(c) for c in new.columns]
    # Hashes pass over NULLs, so which columns are NULL is hashed as well.
    values = [c.isNull() for c in columns] + columns
    hashes = lambda rows, n: rows.select(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"), F.lit(n).alias("n"))
    surplus = hashes(new, 1).unionByName(hashes(before, -1)).groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 0")
    return surplus.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _replace(rows: DataFrame, name: str, partition: str, touched: list, left: set | None = None) -> None:
    """Replace the ``touched`` partitions of table ``name`` by ``rows``, which hold the partitions ``left``."""
    if left is None:
        left = {r[0] for r in rows.select(partition).distinct().collect()}
    write_partitions(rows, name, partition)
    spark = rows.sparkSession
    held = {r[0] for r in spark.table(name).select(partition).distinct().collect()}
    for value in [v for v in touched if v in held and v not in left]:
        write_partitions(spark.createDataFrame([], rows.schema), name, partition, value=str(value))


def _store(spark: SparkSession, rows: DataFrame, name: str, partition: str | None = None, touched: list | None = None, changed: DataFrame | None = None) -> TableChange:
    """Replace table ``name``, or its ``touched`` partitions, by ``rows``, which are worked out more than once and don't read that table.

    ``changed`` are those of ``rows`` that may differ from what the table holds, all if not given.
    """
    differing = None
    if table_exists(spark, name):
        before = spark.table(name)
        differing = _rows_changed(rows if changed is None else changed, before.where(F.col(partition).isin(touched)) if partition else before)
    if partition is None:
        save_table(rows, name, mode="overwrite")
    else:
        _replace(rows, name, partition, touched)
    count = spark.table(name).count()
    return TableChange(name.rpartition(".")[2], count, count if differing is None else differing)


def _store_clean(spark: SparkSession, current: DataFrame, ids: DataFrame, name: str, touched: list) -> TableChange:
    """Put ``current``, the clean latest versions of the transactions ``ids``, in the place of those that table ``name`` holds."""
    day, differing = "transaction_date", None
    rows, left = current, {r[0] for r in current.select(day).distinct().collect()}
    if table_exists(spark, name):
        before = spark.table(name).where(F.col(day).isin(touched))
        differing = _rows_changed(current, before)
        others = before.join(ids, "transaction_id", "left_anti")
        emptied = [d for d in touched if d not in left]
        if emptied:
            left |= {r[0] for r in others.where(F.col(day).isin(emptied)).select(day).distinct().collect()}
        rows = others.unionByName(current)
    _replace(_by_partition(rows, day), name, day, touched, left)
    count = spark.table(name).count()
    return TableChange(name.rpartition(".")[2], count, count if differing is None else differing)


def _by_partition(rows: DataFrame, partition: str) -> DataFrame:
    """``rows`` dealt out so that a task holds few partitions and writes few files. Spark splits large partitions among tasks."""
    return rows.hint("rebalance", F.col(partition))


def _record_activity(spark: SparkSession, schema: str, activity: DataFrame, batch_id: str) -> None:
    write_partitions(activity.withColumn("_batch_id", F.lit(batch_id)), f"{schema}.member_activity", "_batch_id", value=batch_id)


def refresh(
    spark: SparkSession, schema: str, batch_id: str, auths: DataFrame | None = None, run: RunSettings = RunSettings(), *, withdrawn: str | None = None
) -> list[TableChange]:
    """Take bronze batch ``batch_id``, and new card authorisations if any, into silver and gold.

    ``withdrawn`` names a batch that no longer counts, though bronze may still hold it; older versions of its transactions then come
    back. Raises if a transaction's member or date is missing from the dimensions, before the fact table is written.
    """
    use_utc(spark)
    run = run.resolve()
    table = lambda name: f"{schema}.{name}"
    bronze = spark.table(table(BRONZE))
    if withdrawn:
        bronze = bronze.where(F.col("_batch_id") != withdrawn)
    added = bronze.where(F.col("_batch_id") == batch_id)
    named = spark.table(table(BRONZE)).where(F.col("_batch_id").isin([b for b in (batch_id, withdrawn) if b]))
    ids, _ = materialize(named.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct(), "changed_ids")

    # Silver: latest versions of the changed ids, on the dates where any of their versions ever stood.
    day, silver_table = "transaction_date", table("silver_transactions_clean")
    versions = spark.table(table(BRONZE)).where(F.col("transaction_id").isNotNull()).select(*schemas.TRANSACTION.fieldNames(), "_batch_id")
    if table_exists(spark, silver_table):
        versions, _ = materialize(versions.join(ids, "transaction_id", "left_semi"), "versions")
    touched = sorted(r[0] for r in versions.select(utc_date("transaction_timestamp")).distinct().collect())
    counted = versions.where(F.col("_batch_id") != withdrawn) if withdrawn else versions
    current, _ = materialize(silver.silver_transactions(counted), "current")
    changes = [TableChange(BRONZE, bronze.count(), added.count()), _store_clean(spark, current, ids, silver_table, touched)]
    clean = spark.table(silver_table).where(F.col(day).isin(touched))

    # Gold: dimensions first, then what refers to them. Aggregates are written once before they are compared and stored.
    once = lambda rows, partition=None: materialize(_by_partition(rows, partition) if partition else rows, "refreshed")[0]
    _record_activity(spark, schema, transaction_activity(added), batch_id)
    if auths is not None:
        _record_activity(spark, schema, card_activity(auths), f"{batch_id}-cards")
    activity = spark.table(table("member_activity"))
    if withdrawn:
        activity = activity.where(F.col("_batch_id") != withdrawn)
    changes.append(_store(spark, once(members_from_activity(activity)), table("member_dimension")))
    changes.append(_store(spark, once(gold.date_dimension(bronze)), table("date_dimension")))
    fact = gold.transaction_fact(clean)
    for key, dimension in (("member_id", "member_dimension"), ("date_key", "date_dimension")):
        lost = fact.groupBy(key).count().join(spark.table(table(dimension)), key, "left_anti").agg(F.sum("count")).first()[0]
        if lost:
            raise ValueError(f"{lost} transactions have a {key} that {dimension} lacks")
    changes.append(_store(spark, fact, table("transaction_fact"), "date_key", [int(f"{d:%Y%m%d}") for d in touched], gold.transaction_fact(current)))
    changes.append(_store(spark, once(gold.daily_member_summary(clean), day), table("daily_member_summary"), day, touched))
    changes.append(_store(spark, once(fraud.ctr_daily_cash(clean), day), table("ctr_daily_cash"), day, touched))
    OpsTables(spark, f"{schema}_ops").audit.append(run.run_id, PIPELINE, batch_id, SUCCESS, changes[0].rows_changed, run.clock)
    return changes


def repair_batch(spark: SparkSession, schema: str, faulty: str, feed: str, run: RunSettings) -> list[TableChange]:
    """Replace bronze batch ``faulty`` by the rows of its corrected ``feed``, as batch ``run.batch_id``, and refresh every table.

    The feed holds the faulty batch's rows only, so it is loaded whole and the stored mark stays: the next ordinary load goes on after
    the last batch. The faulty rows leave bronze last, when nothing is built from them any more, so a stopped repair can be run
    again. A finished one changes nothing when repeated and returns no changes. The withdrawal and the new load get an audit event each.
    """
    use_utc(spark)
    run, spec, target = run.resolve(), TRANSACTIONS_INCREMENTAL, f"{schema}.{BRONZE}"
    audit = OpsTables(spark, f"{schema}_ops").audit
    if audit.succeeded(spec.pipeline_id, run.batch_id):
        return []
    rows = spec.build(spark, feed).where(F.col(spec.cursor).isNotNull())
    write_partitions(stamp_lineage(rows, spec.source_system, run.batch_id, run.clock), target, "_batch_id", value=run.batch_id)
    changes = refresh(spark, schema, run.batch_id, None, run, withdrawn=faulty)
    bronze, activity = spark.table(target), spark.table(f"{schema}.member_activity")
    count = bronze.where(F.col("_batch_id") == faulty).count()
    for table, name in ((activity, f"{schema}.member_activity"), (bronze, target)):
        write_partitions(spark.createDataFrame([], table.schema), name, "_batch_id", value=faulty)
    audit.append(run.run_id, spec.pipeline_id, faulty, WITHDRAWN, count, run.clock)
    audit.append(run.run_id, spec.pipeline_id, run.batch_id, SUCCESS, changes[0].rows_changed, run.clock)
    return changes
