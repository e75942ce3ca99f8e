"""Invariants of the pipeline on the landed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.plans import jobs
from tests.compare import normalized


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = normalized(jobs.Inputs(spark, odd_dir).clean().collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalized(jobs.Inputs(spark, odd_dir).clean().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_daily_changes_add_up_where_no_count_is_missing(spark, mid_dir):
    rows = jobs.series_reconciliation(spark, mid_dir)
    complete = rows.where(F.col("null_counts") == 0)
    assert complete.count() > 0
    assert complete.where(~F.col("reconciled")).count() == 0


def test_global_table_equals_location_sums(spark, small_dir):
    check = jobs.global_consistency_check(spark, small_dir)
    assert check.count() > 0
    assert check.where(~F.col("consistent")).count() == 0


def test_input_order_does_not_matter(spark, small_dir):
    from tallyframe.operators.series import build_clean_table
    from tallyframe.sources.feeds import wide_feed

    i = jobs.Inputs(spark, small_dir)
    shuffled_c = wide_feed("confirmed", i.confirmed.frame.orderBy(F.rand(7)))
    shuffled_d = wide_feed("deaths", i.deaths.frame.orderBy(F.rand(11)))
    a = normalized(i.clean().collect())
    b = normalized(build_clean_table(shuffled_c, shuffled_d, i.aliases).collect())
    assert a == b


def test_block_length_does_not_change_restated_rows(spark, odd_dir):
    from tallyframe.operators.restatements import apply_to_feeds, latest_update_values

    i = jobs.Inputs(spark, odd_dir)
    # The backlog restates days before and after the feeds' day columns.
    backlog = spark.read.parquet(i.path("backlog_updates")).select(*i.updates.columns)
    winners = latest_update_values(i.updates.unionByName(backlog), i.aliases)
    whole = apply_to_feeds(i.confirmed, i.deaths, i.aliases, winners, block_days=5000)
    cut = apply_to_feeds(i.confirmed, i.deaths, i.aliases, winners, block_days=7)
    assert cut.exceptAll(whole).isEmpty() and whole.exceptAll(cut).isEmpty()
