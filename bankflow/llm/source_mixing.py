"""Mixing sources to target weights by a low-discrepancy schedule.

Every source's documents stand in a shuffled line of words, read again from the start where
its target exceeds its size, and the line is cut into blocks of equal size. The training order is a row
of slots. Slot ``i`` has the van der Corput point of ``i`` (its binary digits mirrored behind
the point), and the source whose stretch of the cumulative targets holds that point fills the
slot, so that every stretch of the schedule has nearly the same mix. The points are a grid,
so each source lists its own slots by mirroring the cells of its stretch; nothing is searched.
The slots of a source are ranked and slot number k takes block number k.

All steps are DataFrame operations. Running sums within a source are taken per hash bucket
first, so that a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow.llm.quality_rules import text_words
from bankflow.session import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 128
SLOTS_PER_ROW = 4096
ROWS_PER_BUCKET = 20_000

def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, NULL last, have the weights in turn and share
    ``total_share`` of all words. A target stops at ``max_repeats`` times its source's size
    and the excess goes to the others by weight. That level is found in closed form: by
    rising ratio of limit to weight, a source is at its limit while the level that the rest
    would get is above its ratio. One row per source enters the windows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    limited = weighted.withColumn("limit", F.col("source_size") * float(max_repeats)).withColumn("ratio", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    rising = everything.orderBy("ratio", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = limited.withColumn("level", level).withColumn("full", F.col("ratio") <= F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * common).alias("target"))


def _mirrored(number: Column, bits: Column) -> Column:
    """The lowest ``bits`` binary digits of ``number`` in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, F.lit("0"))), 2, 10).cast("long")


def source_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per source with words to take: its ``n_blocks``, and the stretch of points that fills its slots."""
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    used = targets.where("target >= 0.5").withColumn("total", F.sum("target").over(everything)).withColumn("high", F.sum("target").over(upto))
    used = used.withColumn("bits", F.greatest(F.lit(1), F.ceil(F.log2(F.col("total") / block_words))).cast("int")).withColumn("points", F.expr("shiftleft(1L, bits)"))
    cell = lambda at: F.least(F.col("points"), F.greatest(F.lit(0), F.round(at / F.col("total") * F.col("points")))).cast("long")
    used = used.withColumns({"first": cell(F.col("high") - F.col("target")), "end": cell(F.col("high")), "rank": F.row_number().over(ordered)})
    return used.select("source", F.greatest(F.lit(1), F.col("end") - F.col("first")).alias("n_blocks"), "first", "end", "bits", "points", "rank")


def slot_schedule(blocks: DataFrame) -> DataFrame:
    """``source, slot, block``: which block of which source fills each slot.

    Slots count from 0 to the next power of two above the number of blocks wanted. A source whose
    stretch is too short for a point has one slot after the others. Sources without words have none.
    """
    pages = blocks.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1, F.lit(SLOTS_PER_ROW).cast("long")))).repartition("source", "page")
    cells = pages.withColumn("block", F.explode(F.sequence("page", F.least(F.col("page") + SLOTS_PER_ROW, F.col("n_blocks")) - 1)))
    slot = F.when(F.col("end") > F.col("first"), _mirrored(F.col("first") + F.col("block"), F.col("bits"))).otherwise(F.col("points") + F.col("rank"))
    return cells.select("source", slot.alias("slot"), "block")


def shuffled_lines(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``start``: the words that stand before the document in its source's shuffled line.

    The order follows a hash of the id, so reruns agree. Rows are summed in hash buckets of
    about ``ROWS_PER_BUCKET`` rows, buckets are summed per source, and both sums are added.
    """
    count = sizes.select(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / ROWS_PER_BUCKET)).cast("long").alias("n")).first()["n"]
    keyed = sizes.withColumn("order", F.xxhash64("doc_id", F.lit("line"))).withColumn("bucket", F.expr(f"shiftrightunsigned(order, 1) div {(1 << 63) // count + 1}"))
    sums = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    lined = keyed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = lined.join(offsets, lined["source"].eqNullSafe(offsets["_source"]) & (lined["bucket"] == offsets["_bucket"]))
    return joined.withColumn("start", F.col("start") + F.col("offset")).drop("_source", "_bucket", "offset", "bucket", "order")


def mixed_pieces(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """``(sized, pieces)``.

    ``sized`` has one row per document: ``row, doc_id, source, size, source_size, target``.
    ``pieces`` is the mix: ``slot, row, doc_id, turn, first_word, words``, the words of a document
    that a slot takes, where ``turn`` counts how often its source's line was begun again. Ordered by
    slot it is the training order. Documents without words have no pieces.
    """
    rows = docs.select("doc_id", "source", F.size(text_words(F.col("text"))).cast("long").alias("size")).withColumn("row", F.monotonically_increasing_id())
    sizes, _ = materialize(rows, "sizes")
    targets, _ = materialize(source_targets(sizes, weights, total_share), "targets")
    named = targets.withColumnRenamed("source", "_source")
    sized = sizes.join(named, sizes["source"].eqNullSafe(named["_source"])).drop("_source")
    blocks, _ = materialize(source_blocks(targets, block_words), "blocks")
    counts = blocks.select(F.col("source").alias("_source"), "n_blocks")
    lines = shuffled_lines(sized.where("size > 0"))
    lines = lines.join(counts, lines["source"].eqNullSafe(counts["_source"])).drop("_source").withColumn("line", F.round("target").cast("long"))
    turns = lines.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))).withColumn("from", F.col("start") + F.col("turn") * F.col("source_size"))
    turns = turns.withColumn("to", F.least(F.col("from") + F.col("size"), F.col("line"))).where("to > from")
    near = "sequence(greatest(0L, from * n_blocks div line - 1), least(n_blocks - 1, (to - 1) * n_blocks div line + 1))"
    cut = turns.withColumn("block", F.explode(F.expr(near)))
    cut = cut.withColumns({"low": F.expr("greatest(from, block * line div n_blocks)"), "high": F.expr("least(to, (block + 1) * line div n_blocks)")}).where("high > low")
    # The schedule grows with the corpus, though Spark takes it for small as it comes from few rows.
    slots = slot_schedule(blocks).select(F.col("source").alias("_source"), F.col("block").alias("_block"), "slot").hint("merge")
    taken = cut.join(slots, cut["source"].eqNullSafe(slots["_source"]) & (cut["block"] == slots["_block"]))
    pieces = taken.select("slot", "row", "doc_id", "turn", (F.col("low") - F.col("from")).alias("first_word"), (F.col("high") - F.col("low")).alias("words"))
    return sized, pieces


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document, ``doc_id, size, source_size, target``, ``taken``: its words in the mix, repeats counted, and ``slots``.

    ``slots`` holds the slot at which each reading of the document begins, and is empty where the mix takes none of it.
    NULL texts have size 0 and NULL is a source of its own. A source's ``taken`` adds up to its
    rounded target. Repeated rows count as documents of their own.
    """
    sized, pieces = mixed_pieces(docs)
    readings = pieces.groupBy("row", "turn").agg(F.sum("words").alias("words"), F.min_by("slot", "first_word").alias("slot"))
    begins = [F.max(F.when(F.col("turn") == turn, F.col("slot"))) for turn in range(MAX_REPEATS)]
    taken = readings.groupBy("row").agg(F.sum("words").alias("taken"), F.array_compact(F.array(*begins)).alias("slots"))
    none = F.array().cast("array<long>")
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("slots", none).alias("slots")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as whole documents in training order: each row as often as the mix takes its words, rounded.

    Each copy stands where the schedule begins a reading of the document, so files written from the result have the mix all along.
    Documents without words, and those of which the mix takes less than half, are left out.
    All columns stay. Rows that share an id share the rounding and the slots.
    """
    copies = F.coalesce(F.round(F.try_divide(F.sum("taken"), F.sum("size"))), F.lit(0)).cast("int")
    begins = F.array(*[F.min(F.get("slots", F.lit(turn))) for turn in range(MAX_REPEATS)])
    taken = words_taken(docs).groupBy(F.col("doc_id").alias("_id")).agg(copies.alias("_copies"), begins.alias("_slots"))
    found = docs.join(taken.where("_copies > 0"), docs["doc_id"].eqNullSafe(F.col("_id")))
    placed = found.withColumn("_slot", F.explode(F.slice("_slots", F.lit(1), F.col("_copies")))).withColumn("_tie", F.xxhash64("text"))
    return placed.repartitionByRange("_slot", "_tie").sortWithinPartitions("_slot", "_tie").select(docs.columns)
