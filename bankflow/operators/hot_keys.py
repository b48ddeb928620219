"""Joining totals of groups back to their rows where one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of the rows is frequent, so there are fewer frequent keys than its inverse.
FREQUENT = 1 / 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``totals``, which has one row per ``key`` and the number of rows behind it in ``count``.

    Rows of frequent keys stay where they are and meet their totals, at most ``1 / FREQUENT`` of them, by broadcast.
    The other keys are joined by shuffle. NULL is a key like others. Rows whose key has no totals are left out.
    """
    least = (totals.agg(F.sum(count)).first()[0] or 0) * FREQUENT
    named = totals.withColumnRenamed(key, "_key")
    frequent = F.broadcast(named.where(F.col(count) > least))
    same = F.col(key).eqNullSafe(F.col("_key"))
    rest = rows.join(frequent.select("_key"), same, "left_anti")
    return rows.join(frequent, same).drop("_key").unionByName(rest.join(named.where(F.col(count) <= least), same).drop("_key"))
