"""Following each card's spells of use while they happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankflow.functions.columns import money, parse_iso_timestamp
from bankflow.operators.fraud import card_key
from bankflow.sinks.tables import table_exists, write_partitions
from bankflow.streaming.cards import _start, auth_file_stream, epoch_batch_id

GAP_US = 30 * 60 * 1_000_000
ALERT_AT = 5


def place_in_sessions(auths: DataFrame) -> DataFrame:
    """Each authorisation once per event id, with its session: ``session`` (a number within the card), ``last``, ``alert`` and ``told``.

    ``alert`` is the time of the session's authorisation number ``ALERT_AT``, NULL if it has fewer. ``told`` is true for the
    whole session if it is for one of its authorisations.
    """
    # All further steps keep a card's rows together, so they are shuffled once.
    once = auths.repartition("card").groupBy("card", "event_id").agg(
        F.min(F.struct("t", "cents", "merchant_id")).alias("a"), F.bool_or("told").alias("told")
    ).select("card", "event_id", "a.*", "told")
    in_order = Window.partitionBy("card").orderBy("t", "event_id")
    number, before = F.row_number().over(in_order), F.lag("t").over(in_order)
    numbered = once.select("*", number.alias("n"), (before.isNull() | (F.col("t") - before >= GAP_US)).alias("starts"))
    session = F.max(F.when(F.col("starts"), F.col("n"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    whole = Window.partitionBy("card", "session")
    fifth = F.when(F.col("n") - F.col("session") == ALERT_AT - 1, F.col("t"))
    return numbered.withColumn("session", session).select(
        "card", "event_id", "t", "cents", "merchant_id", "session",
        F.max("t").over(whole).alias("last"), F.max(fifth).over(whole).alias("alert"), F.bool_or("told").over(whole).alias("told"),
    )


def start_card_sessions(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    *,
    allowance: str = "4 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write alerts and finished sessions of every card to ``target``.

    A session is a longest series of a card's authorisations, each less than 30 minutes after the one before. At its fifth
    one a row with ``ended`` false tells the fraud desk, with the session as known by then; when it is over, a row with ``ended`` true
    holds its final figures. Records may arrive in any order up to ``allowance`` behind the latest one. Authorisations
    without a card or a readable time are left out.

    The authorisations of open sessions are kept in two tables beside ``target``, ``<target>_open_0`` and ``_1``. Micro-batches write them in turn, each
    from the other one, so a replayed micro-batch finds what it started from. They mark sessions already alerted, so two sessions
    that a late record joins give no second alert.
    """
    auths = auth_file_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    timed = auths.select(
        card_key("card_number").alias("card"), "event_id", F.unix_micros(parse_iso_timestamp("auth_ts")).alias("t"),
        F.coalesce((money("auth_amount") * 100).cast("long"), F.lit(0)).alias("cents"), "merchant_id", F.lit(False).alias("told"),
    ).where("card IS NOT NULL AND t IS NOT NULL")
    stream = epoch_batch_id(checkpoint, 0)

    def limit(rows: DataFrame) -> int | None:
        """The time before which nothing is expected any more. The latest authorisation's session is always open, so open ones tell it."""
        return rows.agg(F.unix_micros(F.timestamp_micros(F.max("t")) - F.expr(f"INTERVAL '{allowance}'"))).first()[0]

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session, batch_id = batch.sparkSession, epoch_batch_id(checkpoint, epoch_id)
        before, after = (f"{target}_open_{number % 2}" for number in (epoch_id - 1, epoch_id))
        if epoch_id and table_exists(session, before):
            known = session.table(before).where(F.col("_batch_id") == stream).drop("_batch_id")
            expected = limit(known)
            batch = known.unionByName(batch if expected is None else batch.where(F.col("t") >= expected))
        placed = place_in_sessions(batch).persist()
        try:
            ended = F.col("last") + GAP_US <= F.lit(limit(placed))
            sessions = placed.groupBy("card", "session", "last", "alert", "told").agg(
                F.min("t").alias("first"), F.count(F.lit(1)).alias("auths"), F.sum("cents").alias("cents"), F.count_distinct("merchant_id").alias("merchants")
            )
            due = F.when(F.col("alert").isNotNull() & ~F.col("told"), F.lit(False))
            found = sessions.select(
                "card", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "auths",
                (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("amount"), "merchants", F.timestamp_micros("alert").alias("alert_at"),
                F.explode(F.array_compact(F.array(due, F.when(ended, F.lit(True))))).alias("ended"), F.lit(batch_id).alias("_batch_id"),
            )
            write_partitions(found, target, "_batch_id", value=batch_id)
            still_open = placed.where(~ended).select("card", "event_id", "t", "cents", "merchant_id", (F.col("told") | F.col("alert").isNotNull()).alias("told"))
            write_partitions(still_open.withColumn("_batch_id", F.lit(stream)), after, "_batch_id", value=stream)
        finally:
            placed.unpersist()

    return _start(timed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)
