"""Exact duplicate removal by sorting whole texts so that equal ones stand together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import stored, whole_text

# A group of copies is sorted in slices of about this share of all rows (or this many rows,
# if that is more), so that one very large group spreads over many tasks.
SLICE_SHARE = 10_000
SLICE_ROWS = 1_000


def sorted_runs(
    docs: DataFrame, id_col: str, text_col: str, keep: str, normalise: Callable[[Column], Column], survivors: bool = False
) -> DataFrame:
    """Sort texts and find the runs of equal neighbours.

    Returns for each row its ``id``, whether it ``starts`` a run, the run's ``first_id`` and ``run_size``,
    and the text's digest.  With ``survivors``, only the rows that start a run come back, whole, as ``row``.
    Groups that were sorted in slices have a run in each and are ``sliced``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    carried = [F.struct("*").alias("row")] if survivors else []
    rows = docs.select(*carried, F.col(id_col).alias("id"), normalise(whole_text(F.col(text_col))).alias("body"))
    rows = rows.withColumn("mark", F.xxhash64("body"))

    slice_rows = max(SLICE_ROWS, docs.count() // SLICE_SHARE)
    # At most SLICE_SHARE groups can hold more rows than this, so the table is small at any scale.
    large = (
        rows.groupBy("mark").count().where(F.col("count") > slice_rows)
        .select("mark", F.ceil(F.col("count") / slice_rows).alias("slices"))
    )
    keyed = rows.join(F.broadcast(large), "mark", "left").withColumns({
        "head": F.substring("body", 1, 32),
        "sliced": F.col("slices").isNotNull(),
        "slice": F.coalesce(F.pmod(F.xxhash64("id"), F.col("slices")), F.lit(0)),
    })

    place = ["head", "mark", "slice"]
    first_id = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    in_order = Window.partitionBy(*place).orderBy("body", first_id)
    # Rows of a run are in order of their ids; the same partitions serve both windows.
    run = Window.partitionBy(*place, "run").orderBy(first_id).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (
        keyed.repartitionByRange(*place)
        .withColumn("starts", ~F.col("body").eqNullSafe(F.lag("body").over(in_order)))
        .withColumn("run", F.count_if("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select(*(["row"] if survivors else []), "id", "starts", "sliced", *place, "run", F.sha2("body", 256).alias("text_sha256"))
        .withColumns({"first_id": F.first("id").over(run), "run_size": F.count("*").over(run)})
        .drop(*place, "run")
    )
    return stored(runs.where("starts") if survivors else runs, "exact-runs")


def joined_slices(runs: DataFrame, keep: str) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` of each row's group: its run's own, or those of all slices together."""
    pick = F.min if keep == "smallest" else F.max
    # One row for each sliced group, of which there are at most SLICE_SHARE.
    together = runs.where("sliced and starts").groupBy("text_sha256").agg(pick("first_id").alias("all_id"), F.sum("run_size").alias("all_size"))
    return runs.join(F.broadcast(together), "text_sha256", "left").withColumns({
        "keep_id": F.coalesce("all_id", "first_id"), "group_size": F.coalesce("all_size", "run_size"),
    }).withColumn("kept", F.col("starts") & F.col("id").eqNullSafe(F.col("keep_id")))


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Group rows whose normalised texts are identical, and name the row that stays.

    Texts are range-partitioned by sampled splitters and sorted within each
    partition, which puts equal texts next to each other; each row is then
    compared in full with the row before it.  Runs of equal neighbours are the groups.
    A group large enough to burden one task is sorted in slices, whose runs are
    joined under the SHA-256 digest of the whole text.

    Returns one row per input row: the id column, ``keep_id`` (smallest or
    largest id of the group), ``group_size``, ``kept`` and ``text_sha256``.

    Null text counts as empty text.  A null id is kept only when its group has
    no other id.  Of rows equal in both text and id, one is kept.  An empty
    table gives an empty result.  Other columns are not read.
    """
    groups = joined_slices(sorted_runs(docs, id_col, text_col, keep, normalise), keep)
    return groups.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents with one row left of every group of identical texts, all columns unchanged.

    Null text counts as empty.  Rows that repeat both id and text become one row.
    """
    survivors = sorted_runs(docs, id_col, text_col, keep, lambda text: text, survivors=True)
    return joined_slices(survivors, keep).where("kept").select("row.*")
