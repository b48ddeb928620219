"""Members linked through shared cards and accounts.

Members holding the same link key (``A:<account>``, ``C:<card>``) are joined by a star
to the key's smallest member, which keeps connectivity with one edge per member and key
instead of all pairs. Connected components of that member graph are found with the
alternating large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), which converges in O(log^2 n) rounds: every step is a
minimum per node (a hash aggregate with map-side combining) and an equi-join. Each step's
edges are written to the shared checkpoint folder and read back, so lineage and size
estimates stay short and a lost executor only costs the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions.columns import card_key
from bankflow.operators.reconcile import auths_once
from bankflow.session import checkpoint_root, materialize, remove_own_folder

MIN_CARD_LENGTH = 12


def link_edges(txn: DataFrame, auths: DataFrame) -> DataFrame:
    """Distinct (member_id, key) pairs from shared accounts and cards."""
    acct = txn.where(F.col("member_id").isNotNull() & F.col("account_id").isNotNull()).select(
        "member_id", F.concat(F.lit("A:"), F.col("account_id")).alias("key")
    )
    card = card_key("card_number")
    cards = auths.where(F.col("member_id").isNotNull() & (F.length(card) >= MIN_CARD_LENGTH)).select(
        "member_id", F.concat(F.lit("C:"), card).alias("key")
    )
    return acct.unionByName(cards).distinct()


def shared_key_edges(edges: DataFrame) -> DataFrame:
    """Edges of keys held by two or more members; a key with one member links nobody."""
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= 2)
    return edges.join(shared.select("key"), "key", "left_semi")


def member_star_edges(edges: DataFrame) -> DataFrame:
    """Undirected member pairs ``(a, b)``: each member of a key paired with the key's smallest member."""
    smallest = edges.groupBy("key").agg(F.min("member_id").alias("hub"))
    pairs = edges.join(smallest, "key").select(F.col("member_id").alias("a"), F.col("hub").alias("b"))
    return pairs.where(F.col("a") != F.col("b"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Adjacency ``(u, v)`` in both directions, without self-loops or repeats."""
    forward = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
    backward = pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    return forward.unionByName(backward).where(F.col("u") != F.col("v")).distinct()


def _large_star(adj: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's neighbourhood."""
    low = adj.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _both_ways(out)


def _small_star(adj: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    lower = adj.where(F.col("v") < F.col("u"))
    low = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _both_ways(spokes.unionByName(centre))


def _fingerprint(adj: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes; equal for equal edge sets."""
    return tuple(adj.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_members(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``member_id, group_id`` for members on shared keys; group_id is the smallest member
    id of the component. Members on no shared key are in no group and are not returned."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    adj, folder = materialize(_both_ways(member_star_edges(shared_key_edges(edges))), "links")
    before = _fingerprint(adj)
    for _ in range(max_rounds):
        large, large_folder = materialize(_large_star(adj), "links")
        small, small_folder = materialize(_small_star(large), "links")
        remove_own_folder(spark, large_folder)
        remove_own_folder(spark, folder)
        adj, folder = small, small_folder
        after = _fingerprint(adj)
        if after == before:
            return adj.groupBy(F.col("u").alias("member_id")).agg(F.least(F.col("u"), F.min("v")).alias("group_id"))
        before = after
    raise RuntimeError(f"member links did not converge in {max_rounds} rounds")


def linked_member_groups(txn: DataFrame, auths: DataFrame) -> DataFrame:
    """Members in link groups of two or more, with group id and size."""
    groups = connected_members(link_edges(txn, auths))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return groups.join(sizes.where(F.col("group_size") >= 2), "group_id").select("member_id", "group_id", "group_size")


def shared_card_members(auths: DataFrame) -> DataFrame:
    """Cards used by two or more distinct members."""
    from bankflow.functions.columns import parse_iso_timestamp

    a = auths_once(auths, "card_number", "member_id", "auth_ts").withColumn("card", card_key("card_number")).where(F.length("card") >= MIN_CARD_LENGTH)
    grouped = a.groupBy("card").agg(
        F.sort_array(F.collect_set("member_id")).alias("members"),
        F.count(F.lit(1)).cast("long").alias("auth_count"),
        F.min(parse_iso_timestamp("auth_ts")).alias("first_seen"),
        F.max(parse_iso_timestamp("auth_ts")).alias("last_seen"),
    )
    return grouped.where(F.size("members") >= 2)
