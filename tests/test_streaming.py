"""Streaming jobs: any batch split and a stop/restart give the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyframe.functions.rates import utc_date
from tallyframe.operators import restatements
from tallyframe.sources.tables import read_aliases, read_report_updates
from tallyframe.streaming import updates as streams
from tests.compare import normalized


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files, in order, and return their paths."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage_files(paths: list[str], folder: str) -> None:
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_restart_gives_batch_state(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(os.path.join(odd_dir, "report_updates.parquet"), tempfile.mkdtemp(dir=scratch), 5)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folders = streams.StreamFolders(os.path.join(scratch, "job"))
    aliases = read_aliases(spark, os.path.join(odd_dir, "country_aliases.parquet"))

    _stage_files(parts[:2], landing)
    for q in streams.run_latest_values(spark, landing, aliases, folders, max_files_per_trigger=1):
        q.awaitTermination()
    _stage_files(parts[2:], landing)
    for q in streams.run_latest_values(spark, landing, aliases, folders, max_files_per_trigger=2):
        q.awaitTermination()

    updates = read_report_updates(spark, os.path.join(odd_dir, "report_updates.parquet"))
    expected = restatements.latest_update_values(updates, aliases).collect()
    got = streams.latest_values_state(spark, folders).collect()
    assert normalized(got) == normalized(expected)

    quarantined = spark.read.parquet(folders.quarantine).select("update_id", "reason").collect()
    assert normalized(quarantined) == normalized(restatements.quarantined(updates).collect())


def test_counts_survive_restart(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(os.path.join(odd_dir, "report_updates.parquet"), tempfile.mkdtemp(dir=scratch), 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folders = streams.StreamFolders(os.path.join(scratch, "job"))

    _stage_files(parts[:1], landing)
    streams.run_update_counts(spark, landing, folders).awaitTermination()
    _stage_files(parts[1:], landing)
    streams.run_update_counts(spark, landing, folders, max_files_per_trigger=1).awaitTermination()

    updates = read_report_updates(spark, os.path.join(odd_dir, "report_updates.parquet"))
    valid = restatements.valid_messages(updates)
    expected = valid.groupBy("feed", utc_date(F.col("published_at")).alias("published_day")).count().collect()
    got = streams.update_counts_state(spark, folders).collect()
    assert normalized(got) == normalized(expected)


def test_file_glob_matches_single_file():
    assert streams.file_glob("/data/x/report_updates.parquet") == "/data/x/[r]eport_updates.parquet"
