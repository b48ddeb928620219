"""Trailing sums and counts that stay parallel when one key is very hot.

A range window partitioned by a key sends every row of that key to one task, and looks at all
rows of each frame. Here a row enters the key's time line at its own time and leaves at a given
end; a running total over these points is what is active at any time. The time line is cut into
short slices: totals of whole slices are small, so only the points of one key and slice must meet
in a task, and the work is in proportion to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_totals(
    df: DataFrame,
    keys: list[str],
    ts: str,
    spans: list[tuple[Column, dict[str, Column]]],
    *,
    slice_us: int = 60_000_000,
) -> DataFrame:
    """``df`` with sums over the rows of the same keys that are active at each row's time.

    ``spans`` lists ``(end, {name: value})``: a row's values count from its own time until
    ``end``, in microseconds and exclusive. Values must be integers or decimals, since what
    leaves is subtracted again. NULL values add nothing, and a sum over none is 0. NULL keys form a key of their
    own; rows with a NULL time are left out. The sums replace columns of the same names.
    """
    names = [name for _, values in spans for name in values]
    base = df.select(
        # A struct is never NULL, so NULL keys join by plain equality, and rows needn't be shuffled again for it.
        F.struct(*keys).alias("_key"),
        F.struct(*[c for c in df.columns if c not in names]).alias("_row"),
        F.unix_micros(F.col(ts)).alias("_time"),
        *[end.alias(f"_end{i}") for i, (end, _) in enumerate(spans)],
        *[value.alias(name) for _, values in spans for name, value in values.items()],
    )

    def absent(column: str) -> Column:
        return F.when(F.lit(False), F.col(column))

    enter = F.struct("_time", "_row", *names)
    leave = [
        F.struct(
            F.col(f"_end{i}").alias("_time"), absent("_row").alias("_row"),
            *[(-F.col(name) if name in values else absent(name)).alias(name) for name in names],
        )
        for i, (_, values) in enumerate(spans)
    ]
    points = base.select("_key", F.explode(F.array(enter, *leave)).alias("_point")).select("_key", "_point.*")
    points = points.withColumn("_slice", F.floor(F.col("_time") / F.lit(slice_us)))

    slices = points.groupBy("_key", "_slice").agg(F.bool_or(F.col("_row").isNotNull()).alias("_asked"), *[F.sum(name).alias(name) for name in names])
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select(
        F.col("_key").alias("_key_of"), F.col("_slice").alias("_slice_of"), "_asked",
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_before_{name}") for name in names],
    ).where("_asked").drop("_asked")
    inside = Window.partitionBy("_key", "_slice").orderBy("_time").rangeBetween(Window.unboundedPreceding, 0)
    running = points.select("_key", "_slice", "_row", *[F.coalesce(F.sum(name).over(inside), F.lit(0)).alias(name) for name in names])
    same_slice = (F.col("_key") == F.col("_key_of")) & (F.col("_slice") == F.col("_slice_of"))
    joined = running.where(F.col("_row").isNotNull()).join(earlier, same_slice)
    return joined.select("_row.*", *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in names])


def trailing_totals(
    df: DataFrame,
    keys: list[str],
    ts: str,
    span_us: int,
    values: dict[str, Column],
    *,
    include_lower: bool = True,
    slice_us: int = 60_000_000,
) -> DataFrame:
    """``df`` with the count and sums over each row's trailing span.

    For a row at time t the window is ``[t - span, t]``, or ``(t - span, t]`` when ``include_lower``
    is false. Adds ``window_count`` and one column per entry of ``values``, which is NULL where the window holds
    only NULLs.
    """
    end = F.unix_micros(F.col(ts)) + F.lit(span_us + (1 if include_lower else 0))
    present = {f"_present_{name}": value.isNotNull().cast("long") for name, value in values.items()}
    measures = {"window_count": F.lit(1).cast("long"), **values, **present}
    out = active_totals(df, keys, ts, [(end, measures)], slice_us=slice_us)
    return out.withColumns({name: F.when(F.col(f"_present_{name}") > 0, F.col(name)) for name in values}).drop(*present)
