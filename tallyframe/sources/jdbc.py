"""Writing tables to, and reading them from, a SQL warehouse over JDBC.

The warehouse URL is an argument; credentials come from the caller's
connection properties, never from the library.  A JDBC overwrite is not
atomic: it drops or truncates the target before inserting, so readers can
see an empty or partial table while it runs.  Publish through
``tallyframe.plans.publish`` when readers must never see that.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Rows per INSERT batch.
BATCH_SIZE = 5000


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = BATCH_SIZE,
    mode: str = "overwrite",
    writers: int | None = None,
) -> int:
    """Replace (or append to) ``table`` with ``df`` in ``batch_size``-row batches.

    ``writers`` caps the number of concurrent connections by coalescing the
    partitions before the write.  Returns the number of rows written.
    """
    observation = Observation("jdbc_rows")
    out = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if writers:
        out = out.coalesce(writers)
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=dict(properties or {}))
    return int(observation.get["rows"])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table``; with a partition column, in ``partitions`` parallel ranges.

    Bounds only decide the ranges' edges: rows outside them are still read,
    by the first and last range.  When no bounds are given they are read from
    the table with one ``min``/``max`` query.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).collect()[0]
        lower_bound, upper_bound = bounds["lo"], bounds["hi"]
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=props,
    )
