"""Batch quality checks, computed together in one aggregation pass.

A check reports ``check_name``, ``field_name``, ``passed``, ``violations`` and a
human-readable ``details``. Checks only report; deciding to fail a run is up to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class NullCheck:
    """Count NULLs (an empty string is not NULL)."""

    field: str
    name = "null_check"
    noun = "null(s)"

    def violations(self) -> Column:
        return F.count_if(F.col(self.field).isNull())


@dataclass(frozen=True)
class UniquenessCheck:
    """Count surplus rows: rows minus distinct values, with NULL counted as one value."""

    field: str
    name = "uniqueness_check"
    noun = "duplicate(s)"

    def violations(self) -> Column:
        # Wrapping in a struct makes NULL a countable value for count(DISTINCT ...).
        return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(self.field)))


@dataclass(frozen=True)
class RangeCheck:
    """Count values outside inclusive bounds; NULL and NaN are not counted."""

    field: str
    low: float
    high: float
    name = "range_check"
    noun = "out-of-range value(s)"

    def violations(self) -> Column:
        c = F.col(self.field)
        bad = (c < F.lit(self.low)) | (c > F.lit(self.high))
        return F.count_if(c.isNotNull() & ~F.isnan(c) & bad)


Check = NullCheck | UniquenessCheck | RangeCheck


def check_results(df: DataFrame, checks: list[Check], *, with_row_count: bool = False) -> DataFrame:
    """Run all ``checks`` on ``df`` in a single aggregation, one result row per check.

    Partial aggregation runs on every executor before the (single-row) final merge, so
    the cost is one pass over the batch regardless of how many checks there are.
    With ``with_row_count`` a ``records_processed`` column carries the batch's row count.
    """
    metrics = [chk.violations().cast("long").alias(f"v{i}") for i, chk in enumerate(checks)]
    agg = df.agg(F.count(F.lit(1)).alias("records_processed"), *metrics)
    rows = F.array(
        *[
            F.struct(
                F.lit(chk.name).alias("check_name"),
                F.lit(chk.field).alias("field_name"),
                (F.col(f"v{i}") == 0).alias("passed"),
                F.col(f"v{i}").alias("violations"),
                F.concat(F.lit(f"{chk.field}: "), F.col(f"v{i}").cast("string"), F.lit(f" {chk.noun}")).alias(
                    "details"
                ),
            )
            for i, chk in enumerate(checks)
        ]
    )
    out = agg.select("records_processed", F.inline(rows))
    return out if with_row_count else out.drop("records_processed")


def null_check(df: DataFrame, field: str) -> DataFrame:
    return check_results(df, [NullCheck(field)])


def uniqueness_check(df: DataFrame, field: str) -> DataFrame:
    return check_results(df, [UniquenessCheck(field)])


def range_check(df: DataFrame, field: str, low: float, high: float) -> DataFrame:
    return check_results(df, [RangeCheck(field, low, high)])


def run_report(
    df: DataFrame, checks: list[Check], pipeline_id: str, run_id: str, batch_id: str
) -> DataFrame:
    """Check results of one run, tagged with its pipeline, run, batch and row count."""
    res = check_results(df, checks, with_row_count=True)
    return res.select(
        F.lit(pipeline_id).alias("pipeline_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(batch_id).alias("batch_id"),
        "records_processed",
        "check_name",
        "field_name",
        "passed",
        "violations",
        "details",
    )


@dataclass(frozen=True)
class Rule:
    """A named row-level rule; ``passes`` is true for a good row (NULL counts as failing)."""

    name: str
    passes: Column


def tag_rule_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``failed_rules``: the names of the rules a row breaks, in rule order."""
    names = F.array(*[F.when(F.coalesce(r.passes, F.lit(False)), F.lit(None)).otherwise(F.lit(r.name)) for r in rules])
    return df.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull()))


def rule_failure_counts(tagged: DataFrame, rules: list[Rule]) -> DataFrame:
    """One result row per rule with its failure count, from a ``tag_rule_failures`` frame."""
    aggs = [F.count_if(F.array_contains("failed_rules", r.name)).cast("long").alias(f"v{i}") for i, r in enumerate(rules)]
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("check_name"),
                F.lit(None).cast("string").alias("field_name"),
                (F.col(f"v{i}") == 0).alias("passed"),
                F.col(f"v{i}").alias("violations"),
                F.concat(F.lit(f"{r.name}: "), F.col(f"v{i}").cast("string"), F.lit(" failing row(s)")).alias("details"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return tagged.agg(*aggs).select(F.inline(rows))


def _render(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Large and small numbers are cast to text with an exponent; as decimals they are written out, where that is exact.
        text = c.cast("string")
        plain = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"(\.\d*?[1-9])0+$|\.0+$", "$1")
        plain = F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
        return F.when(text.contains("E") & (plain.try_cast("double") == c), plain).otherwise(text)
    return c.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct non-NULL values, minimum and maximum of every column.

    NaN is not NULL and counts as one distinct value, but is left out of the minimum and
    maximum. Strings compare in binary code-point order; minimum and maximum are rendered
    as text. Distinct counts run in their own aggregation: mixed with the other
    aggregates, Spark's expansion for several distinct counts would copy every full row
    (long text included) once per distinct count.
    """
    fields = df.schema.fields
    simple = [F.count(F.lit(1)).alias("__rows")]
    distinct = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        usable = F.when(~F.isnan(c), c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c
        simple += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            _render(F.min(usable), f.dataType).alias(f"lo{i}"),
            _render(F.max(usable), f.dataType).alias(f"hi{i}"),
        ]
        distinct.append(F.count_distinct(c).alias(f"d{i}"))
    stats = df.agg(*simple).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("__rows").alias("row_count"),
                        F.col(f"n{i}").cast("long").alias("null_count"),
                        F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    counts = df.agg(*distinct).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f"d{i}").cast("long").alias("distinct_count"))
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    joined = stats.join(counts, "column_name")
    return joined.select("column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value")


def _column_changes(target: T.StructType, batch: T.StructType) -> list[tuple]:
    tgt = {f.name.lower(): f for f in target.fields}
    bat = {f.name.lower(): f for f in batch.fields}
    rows = []
    for key in list(tgt) + [k for k in bat if k not in tgt]:
        t, b = tgt.get(key), bat.get(key)
        tt = t.dataType.simpleString() if t else None
        bt = b.dataType.simpleString() if b else None
        change = "added" if t is None else "missing" if b is None else "same" if tt == bt else "retyped"
        rows.append(((t or b).name, tt, bt, change))
    return rows


def schema_drift(spark, target: T.StructType, batch: T.StructType) -> DataFrame:
    """Compare a batch's columns with a target's: added, missing, retyped or same.

    Names compare case-insensitively. This works on schemas only and reads no data.
    """
    return spark.createDataFrame(
        _column_changes(target, batch), "column_name string, target_type string, batch_type string, change string"
    )


class SchemaDrift(ValueError):
    """A batch brings columns that its target lacks or types differently."""


def refuse_drift(target: T.StructType, batch: T.StructType) -> None:
    """Raise ``SchemaDrift`` if the batch has an added or retyped column."""
    drifted = [f"{name} ({change})" for name, _, _, change in _column_changes(target, batch) if change in ("added", "retyped")]
    if drifted:
        raise SchemaDrift(f"load refused, columns changed: {', '.join(drifted)}")


def approx_uniqueness(df: DataFrame, table_name: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated duplicates of ``column`` from a HyperLogLog++ sketch.

    The sketch is merged across partitions, so memory stays constant however large the
    batch is. ``rsd`` is the target relative standard deviation; NULL counts as one value.
    """
    c = F.col(column)
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.approx_count_distinct(c, rsd) + F.max(F.when(c.isNull(), 1).otherwise(0))).alias("estimate"),
    )
    # An estimate can never exceed the number of rows.
    agg = agg.withColumn("approx_distinct", F.least(F.coalesce("estimate", F.lit(0)), F.col("row_count")))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("row_count").cast("long"),
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("long").alias("approx_distinct"),
        (F.col("row_count") - F.coalesce(F.col("approx_distinct"), F.lit(0))).cast("long").alias("approx_duplicates"),
    ).withColumn("passed", F.col("approx_duplicates") == 0)


def check_trend(results: DataFrame) -> DataFrame:
    """Each check's violations from run to run, and where it starts to fail.

    A run counts once per check, by its last result. NULL violations (a check that did not finish)
    are neither a pass nor a failure. ``failing_runs`` counts the failures since the last pass.
    """
    check = ["pipeline_id", "check_name", "field_name"]
    last = results.groupBy(*check, "run_id").agg(F.max_by(F.struct("batch_id", "checked_at", "violations", "seq"), "seq").alias("r"))
    runs = last.select(*check, "run_id", "r.*")
    in_order = Window.partitionBy(*check).orderBy("seq")
    before = F.last("violations", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    seen = runs.withColumn("previous_violations", before).withColumn("_passes", F.count_if(F.col("violations") == 0).over(in_order))
    fails = F.coalesce(F.col("violations") > 0, F.lit(False))
    return seen.select(
        *check,
        "run_id",
        "batch_id",
        "checked_at",
        "violations",
        "previous_violations",
        (fails & (F.coalesce("previous_violations", F.lit(0)) == 0)).alias("started_failing"),
        F.count_if(fails).over(Window.partitionBy(*check, "_passes").orderBy("seq")).alias("failing_runs"),
    )
