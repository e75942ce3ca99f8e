"""The daily full refresh and the partial rebuilds of the country table.

The refresh runs as one Spark application:

1. Read both feeds as text; their day headers are parsed while the plan is
   built, so a stray column fails at once.
2. Build the clean table and write it once, as an unpublished version of the
   raw table.  Everything after reads those files, so the feeds are unpivoted,
   joined and windowed exactly once and the lineage is cut.
3. Check what was counted during that write: cells that hold neither a number nor a missing
   value, and rows that break a quality rule.  A failure raises before anything is published.
4. Build the country and global tables from the new rows as unpublished
   versions, again counting what the table tests need while they are written.
5. Only then publish the raw table, the staging view over it and both daily tables, all in one statement.

Readers therefore see either the previous complete tables or the new ones.
Every run replaces all history, so a retry or a second run on the same input
publishes the same rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import quality, restatements
from tallyframe.operators.rollup import country_daily, global_daily, stage_daily
from tallyframe.operators.series import build_clean_table, same_days
from tallyframe.plans import publish
from tallyframe.schema import CLEAN_COLUMNS, COUNTRY_COLUMNS, GLOBAL_COLUMNS
from tallyframe.session import run_id
from tallyframe.sources.feeds import WideFeed


@dataclass(frozen=True)
class Layout:
    """Where the published tables live: database and table names."""

    raw_db: str = "raw"
    raw_table: str = "raw_daily"
    staging_db: str = "staging"
    staging_view: str = "staging_daily"
    marts_db: str = "marts"
    country_table: str = "country_daily"
    global_table: str = "global_daily"

    @classmethod
    def of_run(cls) -> Layout:
        """Databases of their own for one run."""
        run = run_id()
        return cls(raw_db=f"raw_{run}", staging_db=f"staging_{run}", marts_db=f"marts_{run}")


def staging_view_sql(layout: Layout) -> str:
    """The staging view over the published raw table."""
    counts = ["cumulative_confirmed", "cumulative_deaths", "new_confirmed", "new_deaths"]
    cols = [
        "CAST(`date` AS DATE) AS report_date",
        "country_region",
        "province_state",
        "latitude",
        "longitude",
        *[f"CAST(COALESCE({c}, 0) AS BIGINT) AS {c}" for c in counts],
        "is_data_correction",
    ]
    return f"SELECT {', '.join(cols)} FROM `{layout.raw_db}`.`{layout.raw_table}`"


def refresh_tables(
    spark: SparkSession,
    confirmed: WideFeed,
    deaths: WideFeed,
    aliases: DataFrame,
    layout: Layout = Layout(),
    flag_on: Sequence[str] = ("confirmed", "deaths"),
) -> tuple[publish.StagedTable, publish.StagedTable, publish.StagedTable]:
    """Run the full refresh; return the published raw, country and global versions."""
    raw, country, global_, tests = stage_tables(spark, confirmed, deaths, aliases, layout, flag_on)
    quality.enforce_tests(tests)
    publish.promote(spark, raw, country, global_)
    publish.publish_view(spark, layout.staging_db, layout.staging_view, staging_view_sql(layout))
    return raw, country, global_


def stage_tables(
    spark: SparkSession,
    confirmed: WideFeed,
    deaths: WideFeed,
    aliases: DataFrame,
    layout: Layout = Layout(),
    flag_on: Sequence[str] = ("confirmed", "deaths"),
    gated: bool = True,
) -> tuple[publish.StagedTable, publish.StagedTable, publish.StagedTable, list[tuple]]:
    """Build, check and write all tables without publishing them; also return the table tests' results.

    The feeds are read once.  Unless ``gated``, the quality rules are not enforced.
    """
    watched = [quality.Watched(feed) for feed in (confirmed, deaths)]
    clean = build_clean_table(confirmed, deaths, aliases, flag_on, watch=lambda feed: watched[feed is deaths].feed)
    # The clean rows already stand together by series and block of days.
    raw = publish.stage(clean, layout.raw_db, layout.raw_table, counts=quality.rule_counts())
    written = raw.read(spark).select(*CLEAN_COLUMNS)
    if gated:
        for feed in watched:
            feed.enforce()
        quality.enforce_counts(raw.rows, raw.counts, written)

    nulls = lambda columns: {f"null_{c}": F.count_if(F.col(c).isNull()) for c in columns}
    source = source_of(confirmed, deaths, aliases)
    country = country_daily(stage_daily(written))
    country = publish.stage(country, layout.marts_db, layout.country_table, counts=nulls(quality.NOT_NULL["country_daily"]), source=source)
    global_ = global_daily(country.read(spark).select(*COUNTRY_COLUMNS))
    global_ = publish.stage(global_, layout.marts_db, layout.global_table, counts=nulls(quality.NOT_NULL["global_daily"]))
    # The staging view turns missing counts into zeros, so only its day and country can be null.
    staging = {"null_report_date": raw.counts["not_null:date"], "null_country_region": raw.counts["not_null:country_region"]}
    repeated_days = quality.unique_violations(global_.read(spark), "global_daily", "report_date").collect()
    return raw, country, global_, [
        *quality.null_results("staging_daily", staging), *quality.null_results("country_daily", country.counts),
        *quality.null_results("global_daily", global_.counts), *[tuple(r) for r in repeated_days],
    ]


def source_of(confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame) -> str:
    """A name for the state of the feeds' files and the aliases; empty when the feeds are not read from files."""
    parts = []
    for feed in (confirmed, deaths):
        if not feed.frame.inputFiles():
            return ""
        files = feed.frame.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])
    parts.append(aliases.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])
    return sha256(str(parts).encode()).hexdigest()[:12]


def daily_refresh(
    spark: SparkSession,
    confirmed: WideFeed,
    deaths: WideFeed,
    aliases: DataFrame,
    layout: Layout = Layout(),
    flag_on: Sequence[str] = ("confirmed", "deaths"),
) -> DataFrame:
    """Run the full refresh; return one row per published table with its rows."""
    raw, country, global_ = refresh_tables(spark, confirmed, deaths, aliases, layout, flag_on)
    counts = [
        (layout.raw_table, raw.rows),
        (layout.staging_view, raw.rows),
        (layout.country_table, country.rows),
        (layout.global_table, global_.rows),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def repeated_refresh(
    spark: SparkSession, confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, runs: int, layout: Layout, keep: int | None = None
) -> DataFrame:
    """Refresh ``runs`` times and list the stored versions of each table.

    With ``keep``, all but the last so many versions are removed after every run.
    """
    for _ in range(runs):
        tables = refresh_tables(spark, confirmed, deaths, aliases, layout)
        for table in tables if keep else ():
            publish.prune(spark, table.name, keep)
    lists = [publish.stored_releases(spark, table) for table in tables]
    return lists[0].unionByName(lists[1]).unionByName(lists[2])


def full_refresh_table(clean: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Replace the published raw table with ``clean``; one row with the count."""
    staged = publish.publish(clean, layout.raw_db, layout.raw_table)
    return clean.sparkSession.createDataFrame([(staged.rows,)], "row_count bigint")


def write_by_month(clean: DataFrame, database: str = "raw", table: str = "raw_daily_by_month") -> DataFrame:
    """Publish ``clean`` split into one partition per report month.

    Large months are written by several tasks.  ``read_days`` reads a range of days from
    its months alone.  Returns rows written per month.  Within a partition rows are sorted by
    date, so Parquet statistics let readers skip row groups by day as well.
    """
    with_month = clean.withColumn("month_start", F.trunc(F.col("date"), "month"))
    parts = f"{table}_partitions"
    staged = publish.publish(
        with_month.hint("rebalance", "month_start"), database, parts, partition_by=("month_start",), sort_within=("date",)
    )
    spark = clean.sparkSession
    publish.publish_view(spark, database, table, f"SELECT {', '.join(CLEAN_COLUMNS)} FROM `{database}`.`{parts}`")
    return (
        staged.read(spark)
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def read_days(
    spark: SparkSession, start: _dt.date, end: _dt.date, database: str = "raw", table: str = "raw_daily_by_month"
) -> DataFrame:
    """Clean rows for dates in [start, end] of the table split by month; other months are not read."""
    rows = publish.read(spark, database, f"{table}_partitions")
    in_months = F.col("month_start").between(F.lit(start.replace(day=1)), F.lit(end))
    return rows.where(in_months & F.col("date").between(F.lit(start), F.lit(end))).select(*CLEAN_COLUMNS)


def country_range(
    confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, start: _dt.date, end: _dt.date, average_rows: int = 7
) -> DataFrame:
    """Country rows for report dates in [start, end], equal to a full rebuild.

    Reads the range's day columns, those that the moving average reaches back to, and
    one more for the first daily change.
    """
    confirmed, deaths = confirmed.in_date_order(), deaths.in_date_order()
    needed = [d.date for d in confirmed.days if d.date <= end]
    before = sum(date < start for date in needed)
    skipped = max(before - average_rows, 0)
    if same_days(confirmed, deaths):
        confirmed, deaths = (replace(f, days=f.days[skipped : len(needed)]) for f in (confirmed, deaths))
    else:
        skipped = 0
    rows = stage_daily(build_clean_table(confirmed, deaths, aliases))
    if skipped:
        rows = rows.where(F.col("report_date") > F.lit(needed[skipped]))
    return country_daily(rows, average_rows).where(F.col("report_date").between(F.lit(start), F.lit(end)))


def backfill_country_range(
    spark: SparkSession,
    confirmed: WideFeed,
    deaths: WideFeed,
    aliases: DataFrame,
    start: _dt.date,
    end: _dt.date,
    layout: Layout = Layout(),
) -> DataFrame:
    """Rebuild the country table for [start, end] and patch the published table.

    Published rows outside the range are kept as they are; the patched table
    is published as a new version.  With no published table yet, the full
    country table is published.  Returns the range as published.
    """
    in_range = F.col("report_date").between(F.lit(start), F.lit(end))
    if publish.table_exists(spark, layout.marts_db, layout.country_table):
        kept = publish.read(spark, layout.marts_db, layout.country_table).where(~in_range)
        patched = kept.select(*COUNTRY_COLUMNS).unionByName(country_range(confirmed, deaths, aliases, start, end))
    else:
        patched = country_daily(stage_daily(build_clean_table(confirmed, deaths, aliases)))
    staged = publish.publish(patched, layout.marts_db, layout.country_table)
    return staged.read(spark).where(in_range).select(*COUNTRY_COLUMNS)


def restated_countries(updates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Countries that a valid message names."""
    return restatements.keyed(restatements.valid_messages(updates), aliases).select("country_region").distinct()


def restated_country_rows(
    confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, updates: DataFrame, touched: DataFrame
) -> DataFrame:
    """Country rows with the winning restatements applied, for the touched countries alone.

    Other countries' wide rows are left out before their days are exploded.
    """
    winners = restatements.latest_update_values(updates, aliases)
    rows = restatements.apply_to_feeds(confirmed, deaths, aliases, winners, only=touched)
    return country_daily(stage_daily(rows))


def base_country_table(
    spark: SparkSession, confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """The country table of these feeds without restatements: a stored version if there is one, else a new one."""
    source = source_of(confirmed, deaths, aliases)
    stored = publish.find(spark, layout.marts_db, layout.country_table, source) if source else None
    if stored is None:
        rows = country_daily(stage_daily(build_clean_table(confirmed, deaths, aliases)))
        stored = publish.stage(rows, layout.marts_db, layout.country_table, source=source)
    return stored.read(spark).select(*COUNTRY_COLUMNS)


def refresh_marts(
    spark: SparkSession, confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, updates: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Bring both daily tables up to date with the landed restatements; return the country table.

    Only countries that a valid message touches are built again; all others keep their stored
    rows.  Both tables are published in one statement.
    """
    touched = restatements.stored(restated_countries(updates, aliases))
    same = F.col("country_region").eqNullSafe(F.col("touched"))
    kept = base_country_table(spark, confirmed, deaths, aliases, layout).join(touched.toDF("touched"), same, "left_anti")
    fresh = restated_country_rows(confirmed, deaths, aliases, updates, touched)
    country = publish.stage(kept.unionByName(fresh), layout.marts_db, layout.country_table)
    rows = country.read(spark).select(*COUNTRY_COLUMNS)
    publish.promote(spark, country, publish.stage(global_daily(rows), layout.marts_db, layout.global_table))
    return rows
