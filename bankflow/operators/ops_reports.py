"""Operational reports over the audit table and the bronze tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.functions.columns import clean_code, parse_iso_timestamp, utc_date
from bankflow.operators.marks import current_marks


def _distinct_events(events: DataFrame) -> DataFrame:
    """Audit events with double-written copies removed (copies share run_id)."""
    return events.dropDuplicates(["run_id"])


def run_volume_change(events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each successful run's rows against the pipeline's previous successful run.

    ``flagged`` marks changes beyond ``threshold`` (as a ratio) and empty runs. The window
    is per pipeline over its successful runs, one row per run.
    """
    ok = _distinct_events(events).where(clean_code("status") == "SUCCESS")
    w = Window.partitionBy("pipeline_id").orderBy("ts", "run_id")
    prev = F.lag("records_processed").over(w)
    out = ok.select("pipeline_id", "run_id", "ts", "records_processed", prev.alias("previous_records"))
    ratio = F.when(
        F.col("records_processed").isNotNull() & F.col("previous_records").isNotNull() & (F.col("previous_records") != 0),
        F.col("records_processed") / F.col("previous_records") - 1,
    )
    out = out.withColumn("change_ratio", ratio.cast("double"))
    flagged = F.coalesce(F.abs("change_ratio") > threshold, F.lit(False)) | F.coalesce(
        F.col("records_processed") == 0, F.lit(False)
    )
    return out.withColumn("flagged", flagged)


def run_outcomes_daily(events: DataFrame) -> DataFrame:
    """Per pipeline and UTC day: attempts, successes, failures, batches, retried batches, rows."""
    ev = _distinct_events(events).select(
        "pipeline_id", "batch_id", "records_processed", utc_date("ts").alias("run_date"), clean_code("status").alias("st")
    )
    per_batch = ev.groupBy("pipeline_id", "run_date", "batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("st") == "SUCCESS").alias("successes"),
        F.count_if(F.col("st") == "FAILED").alias("failures"),
        F.sum(F.when(F.col("st") == "SUCCESS", F.col("records_processed"))).alias("rows_loaded"),
    )
    return per_batch.groupBy("pipeline_id", "run_date").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("successes").cast("long").alias("successes"),
        F.sum("failures").cast("long").alias("failures"),
        F.count(F.lit(1)).cast("long").alias("batches"),
        F.count_if(F.col("attempts") > 1).cast("long").alias("retried_batches"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
    )


def late_arrival_report(txn: DataFrame) -> DataFrame:
    """Lag from transaction time to change time, by UTC arrival date and lateness bucket."""
    rows = txn.where(F.col("last_modified_ts").isNotNull())
    lag = F.unix_micros("last_modified_ts") - F.unix_micros("transaction_timestamp")
    hour = 3_600_000_000
    bucket = (
        F.when(lag < 0, "negative")
        .when(lag <= hour, "on_time")
        .when(lag <= 24 * hour, "same_day")
        .when(lag <= 7 * 24 * hour, "late")
        .otherwise("very_late")
    )
    tagged = rows.select(
        utc_date("last_modified_ts").alias("arrival_date"),
        bucket.alias("bucket"),
        F.expr("(unix_micros(last_modified_ts) - unix_micros(transaction_timestamp)) div 1000000").alias("lag_s"),
    )
    return tagged.groupBy("arrival_date", "bucket").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"), F.max("lag_s").cast("long").alias("max_lag_seconds")
    )


def table_freshness(tables: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """Row count, batch count and latest ingestion of each bronze table, with its age at ``now``."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.count_distinct("_batch_id").cast("long").alias("batch_count"),
                F.max("_ingestion_timestamp").alias("latest_ingestion"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.expr("(unix_micros(now_ts) - unix_micros(latest_ingestion)) div 1000000")
    return (
        out.withColumn("now_ts", F.lit(now).cast("timestamp"))
        .withColumn("age_seconds", age.cast("long"))
        .drop("now_ts")
    )


def batch_lineage(bronze: DataFrame, events: DataFrame, pipeline_id: str | None = None) -> DataFrame:
    """Each batch in a bronze table with its latest SUCCESS event and whether it is committed.

    A batch is committed when a SUCCESS event exists and its row count equals the rows
    found in the table; readers keep only committed batches. Loads can share a batch id, so name
    the table's pipeline where ``events`` holds several.
    """
    counts = bronze.groupBy("_batch_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    own = events if pipeline_id is None else events.where(F.col("pipeline_id") == pipeline_id)
    ok = _distinct_events(own).where(clean_code("status") == "SUCCESS")
    latest = ok.groupBy("batch_id").agg(F.max_by("records_processed", F.struct("ts", "run_id")).alias("audited_rows"))
    joined = counts.join(latest, counts["_batch_id"] == latest["batch_id"], "left")
    has_success = F.col("batch_id").isNotNull()
    return joined.select(
        F.col("_batch_id").alias("batch_id"),
        "row_count",
        F.col("audited_rows").cast("long"),
        (has_success & F.coalesce(F.col("audited_rows") == F.col("row_count"), F.lit(False))).alias("committed"),
    )


def committed_rows(bronze: DataFrame, events: DataFrame, pipeline_id: str | None = None) -> DataFrame:
    """Bronze rows of committed batches only, which is what downstream readers should see.

    The set of committed batch ids is one row per batch, so it is broadcast: a shuffle by batch
    would bring all rows of a batch into one task. The semi-join keeps the bronze columns unchanged.
    """
    committed = batch_lineage(bronze, events, pipeline_id).where(F.col("committed")).select(F.col("batch_id").alias("_batch_id"))
    return bronze.join(F.broadcast(committed), "_batch_id", "left_semi").select(*bronze.columns)


def stored_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Catalog, schema, name, storage format and row count of tables named ``catalog.schema.table``."""
    found = []
    for name in names:
        provider = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first()["data_type"]
        parts = [F.lit(part).alias(f"{kind}_name") for kind, part in zip(("catalog", "schema", "table"), name.split("."))]
        counted = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        found.append(counted.select(*parts, F.lit(provider.lower()).alias("table_format"), "row_count"))
    return reduce(DataFrame.unionByName, found)


# The load that each feed belongs to; any other feed is a load of its own.
LOAD_OF_FEED = {"card_auth": "cards", "card_clearing": "cards", "compliance_lists": "compliance"}


def load_health(marks: DataFrame, events: DataFrame, results: DataFrame) -> DataFrame:
    """Each feed's current mark, last success, failed runs since then, and its load's checks that now fail."""
    feeds = marks.select("pipeline_id").unionByName(events.select("pipeline_id")).distinct()
    names = F.create_map(*[F.lit(x) for pair in LOAD_OF_FEED.items() for x in pair])
    named = feeds.withColumn("load_name", F.coalesce(names[F.col("pipeline_id")], "pipeline_id"))
    current = current_marks(marks).select("pipeline_id", parse_iso_timestamp("watermark_value").alias("mark_instant"))
    status = clean_code("status")
    successes = events.where(status == "SUCCESS").groupBy("pipeline_id").agg(F.max("ts").alias("last_success"))
    since = events.where(status == "FAILED").join(successes, "pipeline_id", "left").where("last_success IS NULL OR ts > last_success")
    failures = since.groupBy("pipeline_id").agg(F.count_distinct("run_id").alias("failed_runs"))
    finished = results.where("violations IS NOT NULL").groupBy(F.col("pipeline_id").alias("load_name"), "check_name", "field_name")
    latest = finished.agg(F.max_by("violations", "seq").alias("violations"))
    checks = latest.groupBy("load_name").agg(F.count_if(F.col("violations") > 0).alias("failing_checks"))
    joined = named.join(current, "pipeline_id", "left").join(successes, "pipeline_id", "left").join(failures, "pipeline_id", "left").join(checks, "load_name", "left")
    columns = ["pipeline_id", "load_name", "mark_instant", "last_success", "failed_runs", "failing_checks"]
    return joined.fillna(0, ["failed_runs", "failing_checks"]).select(*columns)
