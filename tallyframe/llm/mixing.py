"""Mixing sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import split_words

# Documents of a source are laid out in this many slots, so that running totals of a large
# source are summed in many tasks.
SLOTS = 4096


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), trends: Sequence[float] = (-0.5, 0.0, 0.5), max_repeats: int = 3
) -> DataFrame:
    """How many words the mix takes from each source, and how its weight moves over training.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources in
    code-point order (null last) take the weights in turn and share all words in
    proportion.  A target stops at ``max_repeats`` times the source's size; what
    is above goes to the other sources by weight.  Adds ``target`` and ``trend``.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (turn + 1).cast("int"))
    ceiling = F.col("source_size") * F.lit(float(max_repeats))
    by_ceiling = Window.orderBy("full_at", "source")
    after = by_ceiling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = sizes.withColumns({"weight": pick(weights), "trend": pick([trends[i % len(trends)] for i in range(len(weights))])})
    # ``full_at`` is the share per unit of weight at which a source reaches its ceiling.  The common
    # share is the first one, from the lowest ceiling up, that its own source can still supply.
    ranked = ranked.withColumn("full_at", ceiling / F.col("weight"))
    ranked = ranked.withColumn(
        "share",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    )
    ranked = ranked.withColumn("common", F.min(F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "share"))).over(everything))
    target = F.least(ceiling, F.coalesce(F.col("common.share") * F.col("weight"), ceiling))
    return ranked.select("source", "source_size", "trend", target.alias("target"))


def training_time(done: Column, trend: Column) -> Column:
    """When, from 0 to 1, a source has supplied the share ``done`` of its target.

    A source's weight at time t is in proportion to 1 + trend * (2t - 1), so by
    then it has supplied (1 - trend) * t + trend * t^2; this inverts that.
    """
    start = 1 - trend
    return 2 * done / (start + F.sqrt(start * start + 4 * trend * done))


def schedule(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    size: Column | None = None,
    seed: int = 17,
    **mix,
) -> DataFrame:
    """Give every document the number of times the mix takes it, and its place in training.

    Each source's documents stand in an order drawn from their ids.  Read again
    and again, they fill the source's target; a document is taken once for each
    reading that reaches its middle before the target is met.  The words of a
    source therefore come within one document of its target, and no document is
    taken more than ``max_repeats`` times.

    Returns one row per input row: ``row`` (all input columns), ``size``,
    ``source_size``, ``target``, ``copies`` and ``times`` (one training time from
    0 to 1 per copy).  Null text has size 0, null sources form one source, and
    a source without words is not taken.  Equal ids with equal columns may swap places.
    ``size`` replaces the word count of the text; ``mix`` is passed to ``source_targets``.
    """
    max_repeats = mix.get("max_repeats", 3)
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        _key(F.col(source_col)).alias("key"),
        (word_count(F.col(text_col)) if size is None else size).alias("size"),
        place.alias("place"),
        F.shiftrightunsigned(place, 64 - (SLOTS - 1).bit_length()).alias("slot"),
    )
    slots = rows.groupBy("source", "key", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), **mix)
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("key", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start")).join(
        targets.withColumn("key", _key(F.col("source"))).drop("source"), "key"
    )

    within = Window.partitionBy("key", "slot").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("slot_start") + F.sum("size").over(within) - F.col("size") / 2
    placed = rows.drop("source").join(slots, ["key", "slot"]).withColumn("middle", middle)
    copies = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(F.least(copies, F.lit(max_repeats)), F.lit(0))).otherwise(0)
    placed = placed.withColumn("copies", copies.cast("int"))
    reading = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    done = lambda turn: F.least((F.col("middle") + turn * F.col("source_size")) / F.col("target"), F.lit(1.0))
    return placed.select(
        "row", "size", "source_size", "target", "copies",
        F.transform(reading, lambda turn: training_time(done(turn), F.col("trend"))).alias("times"),
    )


def training_order(scheduled: DataFrame) -> DataFrame:
    """The mixed documents with their own columns, repeated as scheduled and sorted by training time."""
    copies = scheduled.select("row", F.explode("times").alias("time"))
    return copies.repartitionByRange("time").sortWithinPartitions("time").select("row.*")


def _key(source: Column) -> Column:
    """A source as text that also matches null to null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
