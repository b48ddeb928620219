"""Grouped prefix join: documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Sets are handled as sorted 64-bit shingle hashes. Equal sets share one key and are one member
from the start. Four exact filters and a check then lead to the links:

1. *Repeats.* A partner holds at least 75 % of a set. Over the shingles whose hash lies in a fixed
   part of the hash range, at most a quarter of the set can be missing from its partner; sets with more shingles there that no
   other set has are done. This leaves little but near copies and passes on only that part.
2. *Prefix.* With shingles in one global order, the common ones last, similar sets share a
   shingle within the first quarter of each.
3. *Groups.* Sets of equal size and prefix form a group and are filtered as one.
4. *Size and place.* Partners' sizes differ by a quarter at most, and what follows their first common
   shingle is long enough.

Candidates are checked in two steps, since only connected classes are wanted. First each set is checked
against one hub per prefix shingle, the one most like all others, which links most copies without forming all pairs. Then
groups that share a prefix shingle but lie in different classes are paired, expanded and
checked, so no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators.hot_keys import join_totals
from bankflow.llm.words import shingle_sets, text_slices
from bankflow.operators.graph import connected_members
from bankflow.session import materialize

SHINGLE_WORDS = 5
PERCENT = 75
#: Part of the hash range that the first filter looks at. A larger part passes on more and filters more sharply.
SAMPLED_RANGE = 0.4
#: At most this many common shingles, over all sets, are put last in the global order.
COMMON_SHINGLES = 1 << 20
_SET = "set_key long, n_shingles int"


def _binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values[bounds[i]:bounds[i + 1]]`` as the bytes of row ``i``."""
    ends = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def _set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a set of shingles; 0 for the empty set."""
    if not len(shingles):
        return 0
    mixed = shingles * np.uint64(0xD6E8FEB86659FD93)
    both = int(np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(32)))) + int(np.add.reduce(mixed)) * 0x9E3779B97F4A7C15
    return (both % (1 << 64) - (1 << 63)) or 1


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, body, set_key, n_shingles`` of every row, and ``sampled``, its shingles in the sampled part of the hash range.

    ``body`` is a hash of the text. Ids can be NULL or repeated, but a row's id and text together tell it from others.
    """
    top = np.uint64(int(SAMPLED_RANGE * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = [(_set_key(s), len(s), np.searchsorted(s, top)) for s in shingle_sets(part.column("text"), SHINGLE_WORDS)]
                keys, sizes, sampled = zip(*sets)
                columns = [pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), pa.array(sampled, pa.int32())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("body"), *columns], names=["doc_id", "body", "set_key", "n_shingles", "sampled"])

    named = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("body"))
    return named.mapInArrow(run, f"doc_id long, body long, {_SET}, sampled int")


def _of_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and hashed text are in ``chosen``; NULL ids match each other."""
    other = chosen.select(F.col("doc_id").alias("_id"), F.col("body").alias("_of"))
    return docs.join(other, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_of")), "left_semi")


def _sampled_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """The sampled shingles of all sets, packed by hash range: one row per run of documents and range.

    A row lists its owners' keys, how many shingles each has in the range, and the shingles.
    A task passes each distinct set on once, so copies do not multiply. Shingles that several sets of one slice hold are counted
    for these sets at once, in rows without shingles, and passed on a single time for owner 0, so that a shingle of every document fills no task.
    """
    top = np.uint64(int(SAMPLED_RANGE * 2**64))
    width = np.uint64(int(top) // blocks + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys, sets = [], []
                for shingles in shingle_sets(part.column("text"), SHINGLE_WORDS):
                    key = _set_key(shingles)
                    if key and key not in seen:
                        if len(seen) >= 1_000_000:
                            seen.clear()
                        seen.add(key)
                        keys.append(key)
                        sets.append(shingles[: np.searchsorted(shingles, top)])
                if not keys:
                    continue
                values = np.concatenate(sets)
                owners = np.repeat(np.arange(len(keys)), [len(s) for s in sets])
                order = np.argsort(values, kind="stable")
                values, owners = values[order], owners[order]
                same = values[1:] == values[:-1]
                first, last = np.concatenate(([True], ~same)), np.concatenate((~same, [True]))
                found = np.bincount(owners[~(first & last)], minlength=len(keys)).astype(np.int32)
                credited = np.array([0, len(keys)])
                columns = [pa.array([0], pa.int32()), _binary_rows(np.array(keys, np.int64), credited), _binary_rows(found, credited), pa.array([b""])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "owners", "counts", "shingles"])
                keys.append(0)
                values, owners = values[first], np.where(last, owners, len(keys) - 1)[first]
                place = (values // width).astype(np.int64)
                order = np.argsort(place * len(keys) + owners, kind="stable")
                values, cell = values[order], (place * len(keys) + owners)[order]
                starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.zeros(0, np.int64)
                counts = np.diff(np.concatenate((starts, [len(cell)]))).astype(np.int32)
                block, owner = cell[starts] // len(keys), np.array(keys, np.int64)[cell[starts] % len(keys)]
                rows = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1]))) if len(block) else np.zeros(0, np.int64)
                if len(rows):
                    cuts = np.concatenate((rows, [len(block)]))
                    value_cuts = np.concatenate((starts[rows], [len(cell)]))
                    columns = [pa.array(block[rows].astype(np.int32)), _binary_rows(owner, cuts), _binary_rows(counts, cuts), _binary_rows(values, value_cuts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["block", "owners", "counts", "shingles"])

    return docs.select("text").mapInArrow(run, "block int, owners binary, counts binary, shingles binary")


def repeated_counts(docs: DataFrame) -> DataFrame:
    """``set_key, repeated``: per hash range, the sampled shingles of a set that another set has too, where there are any."""
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, values = [], []
        for batch in batches:
            for own, counts, shingles in zip(*(batch.column(name) for name in ("owners", "counts", "shingles"))):
                if not len(shingles.as_buffer()):
                    counted = [pa.array(np.frombuffer(column.as_buffer(), kind)) for column, kind in ((own, np.int64), (counts, np.int32))]
                    yield pa.RecordBatch.from_arrays(counted, names=["set_key", "repeated"])
                    continue
                owners.append(np.repeat(np.frombuffer(own.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int32)))
                values.append(np.frombuffer(shingles.as_buffer(), np.uint64).copy())
        if not owners:
            return
        owner, value = np.concatenate(owners), np.concatenate(values)
        owners.clear(), values.clear()
        order = np.lexsort((owner, value))
        owner, value = owner[order], value[order]
        first = np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))
        owner, value = owner[first], value[first]
        same = value[1:] == value[:-1]
        repeated = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        keys, counts = np.unique(owner[repeated], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int32))], names=["set_key", "repeated"])

    placed = _sampled_blocks(docs, blocks).repartitionById(blocks, "block").select("owners", "counts", "shingles")
    return placed.mapInArrow(run, "set_key long, repeated int")


def near_copy_sets(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``set_key, n_shingles, shingles`` (array of long) of the sets that pass the first filter."""
    counts = repeated_counts(docs).groupBy("set_key").agg(F.sum("repeated").alias("repeated"))
    sets = sizes.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("doc_id", "body")).alias("of"), F.first("n_shingles").alias("n_shingles"), F.first("sampled").alias("sampled"))
    missing = F.col("sampled") - F.coalesce("repeated", F.lit(0))
    left = sets.join(counts, "set_key", "left").where(missing * 100 <= F.col("n_shingles") * (100 - PERCENT)).select("of.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), SHINGLE_WORDS))
                bounds = np.cumsum([0, *map(len, sets)])
                flat = pa.array(np.concatenate(sets).view(np.int64))
                columns = [pa.array([_set_key(s) for s in sets], pa.int64()), pa.array(np.diff(bounds).astype(np.int32)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), flat)]
                yield pa.RecordBatch.from_arrays(columns, names=["set_key", "n_shingles", "shingles"])

    texts = _of_rows(docs, left).select("text")
    return texts.mapInArrow(run, f"{_SET}, shingles array<long>").where("n_shingles > 0").dropDuplicates(["set_key"])


def prefixes(sets: DataFrame) -> DataFrame:
    """``set_key, n_shingles, group_key, centre, prefix``: each set's first shingles in the global order.

    ``centre`` is how common its shingles are on average; an original has more of that than its edited copies.

    That order is by hash, but shingles in more than one of ``COMMON_SHINGLES``-th of all
    postings come last, by how common they are. There are fewer of those than ``COMMON_SHINGLES``, so
    the list can be sent to every task.
    """
    spark = sets.sparkSession
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    least = max(3, total // COMMON_SHINGLES + 1)
    common = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") >= least).toArrow()
    hashes, counts = np.asarray(common["shingle"]), np.asarray(common["count"])
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((hashes[order], counts[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = shared.value
        for batch in batches:
            found, groups, centres = [], [], []
            for size, shingles in zip(batch.column("n_shingles").to_pylist(), batch.column("shingles")):
                s = np.asarray(shingles.values)
                common = np.zeros(len(s), np.int64)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, s), len(hashes) - 1)
                    common = np.where(hashes[at] == s, counts[at], 0)
                prefix = s[np.lexsort((s, common))[: size - (size * PERCENT + 99) // 100 + 1]]
                found.append(prefix)
                centres.append(common.sum() / size)
                groups.append(_set_key(np.sort(prefix).view(np.uint64)) ^ size)
            bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = pa.array(np.concatenate(found))
            columns = [batch.column("set_key"), batch.column("n_shingles"), pa.array(groups, pa.int64()), pa.array(centres, pa.float64()), pa.ListArray.from_arrays(pa.array(bounds), flat)]
            yield pa.RecordBatch.from_arrays(columns, names=["set_key", "n_shingles", "group_key", "centre", "prefix"])

    return sets.mapInArrow(run, f"{_SET}, group_key long, centre double, prefix array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` whose sets have the similarity, by the whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.asarray(left.values), np.asarray(right.values)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _can_match(size_a: str, size_b: str, at_a: str = "0", at_b: str = "0") -> str:
    """Whether sets whose first common shingle stands at these places can share enough."""
    return f"least({size_a} - {at_a}, {size_b} - {at_b}) * {100 + PERCENT} >= ({size_a} + {size_b}) * {PERCENT}"


def _classes(links: DataFrame) -> DataFrame:
    """``set_key, class_key`` for sets with a link."""
    ends = links.select(F.col("a").alias("member_id"), F.col("b").alias("key")).unionByName(links.select(F.col("b").alias("member_id"), F.col("b").alias("key")))
    return connected_members(ends).select(F.col("member_id").alias("set_key"), F.col("group_id").alias("class_key"))


def _open_groups(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``list_key, group_key, class_key, n_shingles, at`` for groups that share a prefix shingle with another class.

    Shingles held by exactly the same groups would give the same pairs, so they count as one list,
    recognised by the number and the sum of hashes of its groups; ``at`` is a group's first place in it.
    """
    placed = members.join(classes, "set_key", "left").withColumn("class_key", F.coalesce("class_key", "set_key"))
    postings = placed.select("group_key", "class_key", "n_shingles", F.posexplode("prefix").alias("at", "shingle")).distinct()
    holders = F.sum(F.xxhash64("group_key", "class_key").cast("decimal(38,0)"))
    lists = postings.groupBy("shingle").agg(F.xxhash64(holders, F.count(F.lit(1))).alias("list_key"), F.min("class_key").alias("low"), F.max("class_key").alias("high"))
    shared = postings.join(lists.where("low <> high").select("shingle", "list_key"), "shingle")
    return shared.groupBy("list_key", "group_key", "class_key", "n_shingles").agg(F.min("at").alias("at"))


def linked_classes(sets: DataFrame) -> DataFrame:
    """``set_key, class_key`` for every set that is linked to another; a class holds all that links reach."""
    members, _ = materialize(prefixes(sets), "prefixes")
    postings = members.select("set_key", "n_shingles", "centre", F.explode("prefix").alias("shingle"))
    hubs = postings.groupBy("shingle").agg(F.max(F.struct("centre", "set_key", "n_shingles")).alias("hub"), F.count(F.lit(1)).alias("sets")).where("sets > 1").select("shingle", "hub")
    spokes = postings.join(hubs, "shingle").where("set_key <> hub.set_key").where(_can_match("n_shingles", "hub.n_shingles"))
    tried = spokes.select(F.col("set_key").alias("a"), F.col("hub.set_key").alias("b")).distinct()
    first, _ = materialize(similar_pairs(tried, sets), "links")
    classes, _ = materialize(_classes(first), "classes")

    groups, _ = materialize(_open_groups(members, classes), "open_groups")
    side = lambda x: groups.select("list_key", *[F.col(c).alias(f"{c}_{x}") for c in ("group_key", "class_key", "n_shingles", "at")])
    apart = F.expr("class_key_a < class_key_b") & F.expr(_can_match("n_shingles_a", "n_shingles_b", "at_a", "at_b"))
    pairs = side("a").join(side("b").withColumnRenamed("list_key", "list_key_b"), (F.col("list_key") == F.col("list_key_b")) & apart)
    pairs = pairs.select("group_key_a", "class_key_a", "group_key_b", "class_key_b").distinct()
    placed = members.join(classes, "set_key", "left").withColumn("class_key", F.coalesce("class_key", "set_key"))
    inside = lambda x: placed.select(F.col("group_key").alias(f"group_key_{x}"), F.col("class_key").alias(f"class_key_{x}"), F.col("set_key").alias(x))
    expanded = pairs.join(inside("a"), ["group_key_a", "class_key_a"]).join(inside("b"), ["group_key_b", "class_key_b"]).select("a", "b")
    second, _ = materialize(similar_pairs(expanded, sets), "links")
    return _classes(first.unionByName(second))


def _classified(docs: DataFrame) -> DataFrame:
    """``doc_id, body, n_shingles, class_key`` of every row."""
    sizes, _ = materialize(set_sizes(docs), "set_sizes")
    sets, _ = materialize(near_copy_sets(docs, sizes), "sets")
    named = sizes.join(linked_classes(sets), "set_key", "left")
    return materialize(named.select("doc_id", "body", "n_shingles", F.coalesce("class_key", "set_key").alias("class_key")), "classified")[0]


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the document's own included. NULL texts
    and texts without words have no shingles and link with nothing. Repeated rows, and rows that share an id, are
    answered each. Links also pass through rows without an id; a class in which no row has one has a NULL ``component_id``. An empty
    table gives no rows.
    """
    rows = _classified(docs)
    worded = rows.where("n_shingles > 0")
    lowest = worded.groupBy("class_key").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("_rows"))
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    both = join_totals(worded, lowest, "class_key", "_rows").drop("_rows").unionByName(alone)
    return both.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id, or one without an id if none has one. All columns stay.

    Rows that share an id are told apart by their texts. Rows without words are in no class and all stay.
    """
    worded = _classified(docs).where("n_shingles > 0")
    kept = worded.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "body")).alias("of")).select("of.doc_id", "of.body")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return _of_rows(docs.where(has_words), kept).dropDuplicates(["doc_id", "text"]).unionByName(docs.where(~has_words))
