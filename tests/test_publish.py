"""Publishing: replacements are all-or-nothing for readers and safe to repeat."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import quality, restatements
from tallyframe.operators.quality import DataQualityError
from tallyframe.operators.rollup import country_daily, global_daily, stage_daily
from tallyframe.plans import publish, refresh
from tallyframe.plans.jobs import Inputs
from tests.helpers import aliases, feed


def test_failed_write_keeps_previous_rows(spark):
    publish.publish(spark.range(5).withColumnRenamed("id", "v"), "pub_test", "numbers")
    failing = spark.range(1000).select(
        F.when(F.col("id") == 700, F.raise_error(F.lit("made-up failure part-way through the write")))
        .otherwise(F.col("id"))
        .alias("v")
    )
    with pytest.raises(Exception):
        publish.publish(failing.repartition(4), "pub_test", "numbers")
    assert sorted(r.v for r in publish.read(spark, "pub_test", "numbers").collect()) == [0, 1, 2, 3, 4]


def test_full_refresh_twice_gives_same_table(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    layout = refresh.Layout(raw_db="pub_raw")
    first = refresh.full_refresh_table(inputs.clean(), layout).collect()[0].row_count
    second = refresh.full_refresh_table(inputs.clean(), layout).collect()[0].row_count
    table = publish.read(spark, "pub_raw", "raw_daily")
    assert first == second == table.count()
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in inputs.clean().schema]


def test_daily_refresh_publishes_all_tables(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    layout = refresh.Layout(raw_db="ref_raw", staging_db="ref_staging", marts_db="ref_marts")
    counts = {r.table_name: r.row_count for r in refresh.daily_refresh(spark, inputs.confirmed, inputs.deaths, inputs.aliases, layout).collect()}
    assert counts["raw_daily"] == inputs.clean().count() == spark.table("ref_staging.staging_daily").count()
    assert counts["country_daily"] == spark.table("ref_marts.country_daily").count()
    assert counts["global_daily"] == spark.table("ref_marts.global_daily").count()
    again = {r.table_name: r.row_count for r in refresh.daily_refresh(spark, inputs.confirmed, inputs.deaths, inputs.aliases, layout).collect()}
    assert again == counts


def test_failed_gate_publishes_nothing(spark):
    layout = refresh.Layout(raw_db="gate_raw", staging_db="gate_staging", marts_db="gate_marts")
    headers = ["d_1_1_20", "d_1_2_20"]
    good_c = feed(spark, "confirmed", headers, [("p", "A", 1.0, 1.0, 5, 6)])
    good_d = feed(spark, "deaths", headers, [("p", "A", 1.0, 1.0, 1, 1)])
    refresh.daily_refresh(spark, good_c, good_d, aliases(spark), layout)
    # Made-up bad input: deaths above confirmed on every row.
    bad_d = feed(spark, "deaths", headers, [("p", "A", 1.0, 1.0, 9, 9)])
    with pytest.raises(DataQualityError):
        refresh.daily_refresh(spark, good_c, bad_d, aliases(spark), layout)
    assert [r.cumulative_deaths for r in spark.table("gate_raw.raw_daily").orderBy("date").collect()] == [1, 1]
    assert spark.table("gate_marts.country_daily").count() == 2


def test_write_by_month_partitions_and_round_trips(spark, small_dir):
    clean = Inputs(spark, small_dir).clean()
    months = refresh.write_by_month(clean, "pub_month", "by_month").collect()
    assert sum(r.rows for r in months) == clean.count()
    assert all(r.month_start.day == 1 for r in months)
    table = publish.read(spark, "pub_month", "by_month")
    assert table.columns == clean.columns
    assert table.exceptAll(clean).count() == 0 and clean.exceptAll(table).count() == 0

    start, end = dt.date(2021, 1, 20), dt.date(2021, 2, 3)
    some = refresh.read_days(spark, start, end, "pub_month", "by_month")
    expected = clean.where(F.col("date").between(start, end))
    assert some.exceptAll(expected).isEmpty() and expected.exceptAll(some).isEmpty()
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "month_start" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_backfill_matches_full_rebuild(spark, small_dir):
    i = Inputs(spark, small_dir)
    layout = refresh.Layout(marts_db="pub_backfill")
    full = i.country()
    publish.publish(full, layout.marts_db, layout.country_table)
    start, end = dt.date(2021, 6, 1), dt.date(2021, 6, 30)
    rebuilt = refresh.backfill_country_range(spark, i.confirmed, i.deaths, i.aliases, start, end, layout)
    expected = full.where(F.col("report_date").between(start, end))
    assert rebuilt.exceptAll(expected).count() == 0 and expected.exceptAll(rebuilt).count() == 0
    patched = publish.read(spark, layout.marts_db, layout.country_table)
    assert patched.exceptAll(full).count() == 0 and full.exceptAll(patched).count() == 0


def _tiny_feeds(spark, confirmed: int):
    headers = ["d_1_1_20", "d_1_2_20"]
    return (
        feed(spark, "confirmed", headers, [("p", "A", 1.0, 1.0, 5, confirmed)]),
        feed(spark, "deaths", headers, [("p", "A", 1.0, 1.0, 1, 1)]),
        aliases(spark),
    )


@pytest.mark.parametrize("statement", range(12))
def test_a_stop_between_any_two_statements_leaves_one_release(spark, monkeypatch, statement):
    layout = refresh.Layout.of_run()
    refresh.daily_refresh(spark, *_tiny_feeds(spark, 6), layout)
    run, calls = type(spark).sql, []

    def stopping(session, query, *args, **kwargs):
        if len(calls) == statement:
            raise KeyboardInterrupt("made-up stop of the process")
        if query.startswith(("CREATE OR REPLACE", "ALTER")):
            calls.append(query)
        return run(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    try:
        refresh.daily_refresh(spark, *_tiny_feeds(spark, 9), layout)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(type(spark), "sql", run)
    largest = {
        spark.table(f"{database}.{table}").agg(F.max(column)).first()[0]
        for database, table, column in (
            (layout.raw_db, "raw_daily", "cumulative_confirmed"), (layout.staging_db, "staging_daily", "cumulative_confirmed"),
            (layout.marts_db, "country_daily", "cumulative_confirmed"), (layout.marts_db, "global_daily", "global_cumulative_confirmed"),
        )
    }
    assert largest in ({6}, {9})


def test_readers_scan_one_release(spark):
    for last in (1, 2, 3):
        staged = publish.publish(spark.range(last), "pub_scan", "numbers")
    plan = publish.read(spark, "pub_scan", "numbers")._jdf.queryExecution().executedPlan().toString()
    assert f"release#" in plan and f"= {staged.release})" in plan.split("PartitionFilters: [")[1]
    publish.publish(spark.range(4).withColumn("more", F.lit(1)), "pub_scan", "numbers")
    assert publish.read(spark, "pub_scan", "numbers").columns == ["id", "more"]


def test_versions_are_listed_and_pruned(spark):
    layout = refresh.Layout.of_run()
    listed = refresh.repeated_refresh(spark, *_tiny_feeds(spark, 6), 2, layout).collect()
    assert {(r.table_name, r.version_rank, r.is_current, r.row_count) for r in listed} == {
        (table, rank, rank == 1, 2) for table in ("raw_daily", "country_daily", "global_daily") for rank in (1, 2)
    }
    assert all(r.size_bytes > 0 for r in listed)
    kept = refresh.repeated_refresh(spark, *_tiny_feeds(spark, 7), 3, layout, keep=2).collect()
    assert sorted((r.table_name, r.version_rank) for r in kept) == [
        (table, rank) for table in ("country_daily", "global_daily", "raw_daily") for rank in (1, 2)
    ]


def test_unreadable_cells_stop_the_refresh(spark):
    layout, headers = refresh.Layout.of_run(), ["d_1_1_20", "d_1_2_20"]
    # Made-up cells that hold no number.
    cells = [("p", "A", "1.0", "x1", "5", "abc"), ("q", "B", "1e1", " 2", "1.5", "7.0"), ("r", "C", "NaN", "", "NA", "99999999999999999999")]
    confirmed = feed(spark, "confirmed", headers, cells)
    deaths = feed(spark, "deaths", headers, [("p", "A", 1.0, 1.0, -1, None)])
    found = {(r.country_region, r.column_name, r.date, r.cell) for r in quality.unreadable_cells(confirmed).collect()}
    one, two = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    assert found == {
        ("A", "lon", None, "x1"), ("A", "d_1_2_20", two, "abc"), ("B", "lon", None, " 2"), ("B", "d_1_1_20", one, "1.5"),
        ("C", "d_1_2_20", two, "99999999999999999999"),
    }
    assert quality.unreadable_cells(deaths).count() == 0
    with pytest.raises(DataQualityError, match="(?s)5 unreadable cells in confirmed.*confirmed: p, A, 2020-01-02: 'abc'"):
        refresh.daily_refresh(spark, confirmed, deaths, aliases(spark), layout)
    assert not publish.table_exists(spark, layout.raw_db, layout.raw_table)


def test_partial_refresh_equals_a_full_one(spark, small_dir):
    i, layout = Inputs(spark, small_dir), refresh.Layout.of_run()
    some = i.updates.where(F.col("country_region").isin("US", "France", "Atlantis") | F.col("country_region").isNull())
    partial = refresh.refresh_marts(spark, i.confirmed, i.deaths, i.aliases, some, layout)
    winners = restatements.latest_update_values(some, i.aliases)
    full = country_daily(stage_daily(restatements.apply_to_feeds(i.confirmed, i.deaths, i.aliases, winners)))
    assert partial.exceptAll(full).isEmpty() and full.exceptAll(partial).isEmpty()
    assert spark.table(f"{layout.marts_db}.global_daily").exceptAll(global_daily(full)).isEmpty()
