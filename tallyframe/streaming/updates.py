"""Streaming resolution of landed restatements.

Messages are read as a file stream.  Two stateful operators do the work:

* ``dropDuplicates(["update_id"])`` counts a redelivered message once, in
  whatever batch its copy arrives.  No watermark bounds this state: arrival
  order says nothing about publication time, and a watermark would drop a
  late message rather than only its copy.  At scale the state store should be
  the RocksDB provider, which keeps it on local disk, not the JVM heap.
* a ``groupBy`` over the key keeps the winning value and the revision count,
  in update mode.

Each micro-batch's changed keys are appended to a changelog folder together
with the batch id.  The current state is, per key, the row of the highest
batch id.  Spark's checkpoint makes the source offsets and the state survive
a stop; a batch that is re-executed after a failure appends rows identical to
its first attempt, which the read-side resolution absorbs.  Invalid messages
go to their own exactly-once Parquet sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.rates import utc_date
from tallyframe.operators import restatements
from tallyframe.schema import UPDATE_KEY

REPORT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("cumulative", T.LongType()),
    ]
)

WINNER_COLUMNS = [*UPDATE_KEY, "cumulative", "published_at", "update_id", "revisions"]


@dataclass(frozen=True)
class StreamFolders:
    """Folders of one streaming job: checkpoints, changelog and quarantine."""

    root: str

    @property
    def state_checkpoint(self) -> str:
        return f"{self.root}/checkpoint/state"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/checkpoint/quarantine"

    @property
    def changelog(self) -> str:
        return f"{self.root}/changelog"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def file_glob(path: str) -> str:
    """A path pattern the file stream source accepts for a table path.

    The source lists a directory or a glob; a table stored as one file is
    matched through a one-character class, which selects exactly that name
    (and, when the table is a folder, its contents).
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if not name:
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def read_updates_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed messages as a stream, in file order."""
    reader = spark.readStream.schema(REPORT_UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _append_changelog(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def _run_quarantine(messages: DataFrame, folders: StreamFolders, available_now: bool):
    invalid = (
        messages.withColumn("reason", restatements.quarantine_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["update_id"])
    )
    writer = (
        invalid.writeStream.format("parquet")
        .option("path", folders.quarantine)
        .option("checkpointLocation", folders.quarantine_checkpoint)
        .outputMode("append")
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def _run_upserts(aggregated: DataFrame, folders: StreamFolders, available_now: bool):
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_append_changelog(folders.changelog))
        .option("checkpointLocation", folders.state_checkpoint)
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def current_state(spark: SparkSession, changelog: str, key: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    values = [c for c in columns if c not in key]
    log = spark.read.parquet(changelog)
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)


def run_latest_values(
    spark: SparkSession,
    source: str,
    aliases: DataFrame,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the winning-value stream and its quarantine sink.

    Returns the two streaming queries; with ``available_now`` they stop once
    every file present at start has been processed.
    """
    messages = read_updates_stream(spark, source, max_files_per_trigger)
    quarantine = _run_quarantine(messages, folders, available_now)
    valid = messages.where(restatements.quarantine_reason().isNull()).dropDuplicates(["update_id"])
    keyed = restatements.keyed(valid, aliases)
    aggregated = keyed.groupBy(*UPDATE_KEY).agg(
        F.max_by(F.struct("cumulative", "published_at", "update_id"), F.struct("published_at", "update_id")).alias(
            "_win"
        ),
        F.count(F.lit(1)).cast("bigint").alias("revisions"),
    ).select(
        *UPDATE_KEY,
        F.col("_win.cumulative").alias("cumulative"),
        F.col("_win.published_at").alias("published_at"),
        F.col("_win.update_id").alias("update_id"),
        "revisions",
    )
    upserts = _run_upserts(aggregated, folders, available_now)
    return upserts, quarantine


def run_update_counts(
    spark: SparkSession,
    source: str,
    folders: StreamFolders,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the count of valid messages per feed and UTC day."""
    messages = read_updates_stream(spark, source, max_files_per_trigger)
    valid = messages.where(restatements.quarantine_reason().isNull()).dropDuplicates(["update_id"])
    counts = valid.groupBy("feed", utc_date(F.col("published_at")).alias("published_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages")
    )
    return _run_upserts(counts, folders, available_now)


def latest_values_state(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current winning values from the changelog."""
    return current_state(spark, folders.changelog, UPDATE_KEY, WINNER_COLUMNS)


def update_counts_state(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current message counts from the changelog."""
    return current_state(spark, folders.changelog, ["feed", "published_day"], ["feed", "published_day", "messages"])
