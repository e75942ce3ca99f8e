"""Word rules and hand-off storage shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_dir, run_id

WHITESPACE = r"[\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(text: Column) -> Column:
    """The text itself, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, leaving every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def split_words(text: Column, separators: str = WHITESPACE) -> Column:
    """Array of the non-empty words between runs of separators; null text has none."""
    return F.array_remove(F.split(whole_text(text), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often the body uses it.

    A plain column may be written out again at every use when filters and projections
    are merged, which inside a loop over an array costs its square.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def window_hashes(word_hashes: Column, width: int) -> Column:
    """Hash of the run of ``width`` words that starts at each word; the last ones reach past the text."""
    return F.transform(word_hashes, lambda first, i: F.xxhash64(first, *[F.get(word_hashes, i + k) for k in range(1, width)]))


def stored(df: DataFrame, label: str, free_shuffles: bool = False) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after a lost executor,
    read the files instead of computing the table again.  ``free_shuffles`` deletes what was
    shuffled for the table as soon as it is written.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/{label}-{run_id()}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if free_shuffles and before is None:
            spark.conf.unset(FREE_SHUFFLES)
        elif free_shuffles:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
