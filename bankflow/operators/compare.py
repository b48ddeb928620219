"""Finding the rows in which two copies of a table differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14


def _checksums(rows: DataFrame, name: str) -> DataFrame:
    """Per bucket, the number of rows and the sum of their hashes, as one value."""
    total = F.sum(F.col("_hash").cast("decimal(38,0)"))
    return rows.groupBy("_bucket").agg(F.struct(F.count(F.lit(1)).alias("rows"), total.alias("sum")).alias(name))


def compare_tables(left: DataFrame, right: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows that are not the same in both tables: the key, ``difference`` and ``changed_columns``.

    ``difference`` is left_only, right_only or changed; changed rows name their differing columns in the table's order. Both tables
    have the same columns, and a key that is unique and never NULL. Values are compared exactly and NULL equals only NULL.

    Keys are dealt into ``buckets``. Their checksums are compared first, and only rows of buckets that differ are shuffled and
    compared one by one, so two nearly equal copies cost little more than reading them. The list of buckets is bounded and is broadcast.
    """
    columns = [c for c in left.columns if c != key]
    if set(left.columns) != set(right.columns):
        raise ValueError(f"columns differ: {left.columns} and {right.columns}")
    marked = lambda df: df.withColumns({"_bucket": F.pmod(F.xxhash64(key), F.lit(buckets)), "_hash": F.xxhash64(*[x for c in left.columns for x in (F.col(c), F.col(c).isNull())])})
    sums = _checksums(marked(left), "l").join(_checksums(marked(right), "r"), "_bucket", "full")
    differing = F.broadcast(sums.where(~F.col("l").eqNullSafe(F.col("r"))).select("_bucket"))
    side = lambda df, name: marked(df).join(differing, "_bucket", "left_semi").select(key, F.struct(*columns).alias(name))
    both = side(left, "l").join(side(right, "r"), key, "full")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in columns]))
    difference = F.when(F.col("l").isNull(), "right_only").when(F.col("r").isNull(), "left_only").when(F.size(changed) > 0, "changed")
    found = both.select(key, difference.alias("difference"), changed.alias("changed_columns")).where("difference IS NOT NULL")
    return found.withColumn("changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns")))
