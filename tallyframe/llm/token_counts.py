"""Exact token counts for every context limit from a histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def length_histogram(lengths: DataFrame, length_col: str = "length") -> DataFrame:
    """What each context limit would keep, from one count per distinct document length.

    One row per length that occurs, which is also a context limit: ``documents``
    of just that length, ``documents_longer`` and ``tokens_up_to`` (in documents that
    fit whole), ``truncated_tokens`` (left of all documents when each is cut at the limit)
    and ``quantile`` (share of documents that fit).  Between two rows, the truncated total
    grows by ``documents_longer`` per token.  Null lengths are left out.
    """
    counts = lengths.where(F.col(length_col).isNotNull()).groupBy(F.col(length_col).cast("long").alias("length")).agg(
        F.count("*").alias("documents")
    )
    # One row per distinct length: far fewer than documents, and never more than the longest text has tokens.
    upward = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "length",
        "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.sum(F.col("documents") * F.col("length")).over(upward).alias("tokens_up_to"),
        F.sum("documents").over(upward).alias("fitting"),
    ).select(
        "length",
        "documents",
        "documents_longer",
        "tokens_up_to",
        (F.col("tokens_up_to") + F.col("documents_longer") * F.col("length")).alias("truncated_tokens"),
        (F.col("fitting") / (F.col("fitting") + F.col("documents_longer"))).alias("quantile"),
    )
