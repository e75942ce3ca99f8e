"""One job per query: each takes a session and the folder holding the tables.

The folder holds ``confirmed_feed``, ``deaths_feed``, ``country_aliases`` and
``report_updates`` as Parquet.  Every job reads those tables and returns a
DataFrame; jobs that publish tables also write them (see ``refresh`` and
``publish``).  The jobs are thin: the logic lives in ``tallyframe.operators``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import analytics, profiling, quality, repair, reports, restatements
from tallyframe.operators.reshape import clean_locations as clean_feed_locations
from tallyframe.operators.reshape import day_cells, day_dates, unpivot_feed
from tallyframe.operators.rollup import country_daily as build_country_daily
from tallyframe.operators.rollup import global_daily as build_global_daily
from tallyframe.operators.rollup import stage_daily
from tallyframe.operators.series import (
    build_clean_table,
    merge_long,
    merge_measures as merge_feed_measures,
    same_days,
    single_feed_changes,
    totals_until,
    with_daily_changes,
)
from tallyframe.plans import publish, refresh
from tallyframe.schema import CLEAN_COLUMNS, COUNTRY_COLUMNS, GLOBAL_COLUMNS, LOCATION
from tallyframe.session import checkpoint_dir
from tallyframe.sources.feeds import WideFeed, feed_from_csv, read_feed, wide_feed
from tallyframe.sources.tables import read_aliases, read_report_updates
from tallyframe.streaming import updates as streams

# Default range rebuilt by the backfill job (inclusive).
BACKFILL_START = _dt.date(2022, 1, 1)
BACKFILL_END = _dt.date(2022, 3, 31)

# Default publication cut-off of the as-of snapshot.
AS_OF = _dt.datetime(2023, 4, 1, tzinfo=_dt.timezone.utc)


@dataclass
class Inputs:
    """The landed tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    @cached_property
    def confirmed(self) -> WideFeed:
        return read_feed(self.spark, self.path("confirmed_feed"), "confirmed")

    @cached_property
    def deaths(self) -> WideFeed:
        return read_feed(self.spark, self.path("deaths_feed"), "deaths")

    @cached_property
    def aliases(self) -> DataFrame:
        return read_aliases(self.spark, self.path("country_aliases"))

    @cached_property
    def updates(self) -> DataFrame:
        return read_report_updates(self.spark, self.path("report_updates"))

    def clean(self) -> DataFrame:
        return build_clean_table(self.confirmed, self.deaths, self.aliases)

    def staged(self) -> DataFrame:
        return stage_daily(self.clean())

    def country(self) -> DataFrame:
        return build_country_daily(self.staged())

    def global_(self) -> DataFrame:
        return build_global_daily(self.country())

    def countries(self) -> DataFrame:
        """Countries of both feeds, which are those of the country table."""
        locations = clean_feed_locations(self.confirmed, self.aliases).unionByName(clean_feed_locations(self.deaths, self.aliases))
        return locations.select("country_region").distinct()

    def landed(self, name: str) -> WideFeed:
        """A feed as it landed last, from the text of its CSV file."""
        records = self.spark.read.parquet(self.path("landed_csv"))
        return feed_from_csv(records.where(F.col("feed") == name).select("record"), name)

    def winners(self, as_of: _dt.datetime | None = None) -> DataFrame:
        return restatements.latest_update_values(self.updates, self.aliases, as_of)

    def updated_clean(self) -> DataFrame:
        return restatements.apply_to_feeds(self.confirmed, self.deaths, self.aliases, self.winners())


# Reshaping and cleaning ---------------------------------------------------


def unpivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds, one row per feed row and day, location text unchanged."""
    i = Inputs(spark, data_dir)
    return unpivot_feed(i.confirmed).unionByName(unpivot_feed(i.deaths))


def parse_header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day headers of the confirmed feed with position and date."""
    return profiling.header_dates(spark, Inputs(spark, data_dir).confirmed)


def validate_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header checks of both feeds: id columns, days, gaps, order, agreement."""
    i = Inputs(spark, data_dir)
    return profiling.validate_headers(spark, i.confirmed, i.deaths)


def feed_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per token kind in each feed."""
    i = Inputs(spark, data_dir)
    return profiling.token_profile(i.confirmed).unionByName(profiling.token_profile(i.deaths))


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country spelling of the feeds with its canonical name."""
    i = Inputs(spark, data_dir)
    return profiling.canonical_names(profiling.distinct_countries(i.confirmed, i.deaths), i.aliases)


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned location columns of every feed row."""
    i = Inputs(spark, data_dir)
    return clean_feed_locations(i.confirmed, i.aliases).unionByName(clean_feed_locations(i.deaths, i.aliases))


def merge_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long confirmed and deaths totals joined per location and day."""
    i = Inputs(spark, data_dir)
    return merge_feed_measures(i.confirmed, i.deaths, i.aliases).select(
        *LOCATION, "date", "cumulative_confirmed", "cumulative_deaths"
    )


def cumulative_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes and correction flags of the confirmed feed alone."""
    i = Inputs(spark, data_dir)
    return single_feed_changes(i.confirmed, i.aliases).select(
        *LOCATION, "date", "cumulative", "new", "correction"
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean long table: location, day, totals, daily changes, flag."""
    return Inputs(spark, data_dir).clean()


def bridge_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table in which a missing count keeps the last known one, so that gaps don't count as new cases."""
    i = Inputs(spark, data_dir)
    return build_clean_table(i.confirmed, i.deaths, i.aliases, bridge=True)


def correction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean-table row and measure whose daily change is negative."""
    clean = Inputs(spark, data_dir).clean()
    events = F.array(
        F.struct(
            F.lit("confirmed").alias("measure"),
            F.col("new_confirmed").alias("new_value"),
            F.col("cumulative_confirmed").alias("cumulative"),
        ),
        F.struct(
            F.lit("deaths").alias("measure"),
            F.col("new_deaths").alias("new_value"),
            F.col("cumulative_deaths").alias("cumulative"),
        ),
    )
    negative = clean.where((F.col("new_confirmed") < 0) | (F.col("new_deaths") < 0))
    return (
        negative.select(*LOCATION, "date", F.inline(events))
        .where(F.col("new_value") < 0)
        .select(*LOCATION, "date", "measure", "new_value", "cumulative")
    )


# Quality ------------------------------------------------------------------


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule report of the clean table; raises when a rule fails, so the load stops."""
    return quality.checked_report(Inputs(spark, data_dir).clean())


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of both feeds that hold neither a number nor a missing value."""
    i = Inputs(spark, data_dir)
    return quality.unreadable_cells(i.confirmed).unionByName(quality.unreadable_cells(i.deaths))


def gate_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level failure cases of the quality rules."""
    return quality.failure_rows(Inputs(spark, data_dir).clean())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table's columns checked against the published contract."""
    return quality.conform_report(Inputs(spark, data_dir).clean())


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and unique tests of the staging view and both daily tables; raises on a violation."""
    i = Inputs(spark, data_dir)
    *_, results = refresh.stage_tables(spark, i.confirmed, i.deaths, i.aliases, gated=False)
    quality.enforce_tests(results)
    return spark.createDataFrame(results, quality.TEST_RESULTS)


# Daily tables -------------------------------------------------------------


def staging_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows (report_date, counts with NULL as zero), published as a view.

    The clean rows are published as the raw table and the staging view is
    defined over it; the result is read through the view.
    """
    layout = refresh.Layout()
    publish.publish(Inputs(spark, data_dir).clean(), layout.raw_db, layout.raw_table)
    publish.publish_view(spark, layout.staging_db, layout.staging_view, refresh.staging_view_sql(layout))
    return publish.read(spark, layout.staging_db, layout.staging_view)


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-day totals, correction flag, fatality rate and moving average.

    Rebuilt and stored as the published country table on every run; the
    result is read back from the stored version.
    """
    i, layout = Inputs(spark, data_dir), refresh.Layout()
    source = refresh.source_of(i.confirmed, i.deaths, i.aliases)
    staged = publish.publish(i.country(), layout.marts_db, layout.country_table, source=source)
    return staged.read(spark).select(*COUNTRY_COLUMNS)


def global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global totals per day and the countries reporting, stored as a table.

    Built from the stored country table, as the refresh does, and returned
    in date order.
    """
    country = country_daily(spark, data_dir)
    layout = refresh.Layout()
    staged = publish.publish(build_global_daily(country), layout.marts_db, layout.global_table)
    return staged.read(spark).select(*GLOBAL_COLUMNS).orderBy("report_date")


# Publishing ---------------------------------------------------------------


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh: gate, publish raw, staging and daily tables; row counts."""
    i = Inputs(spark, data_dir)
    return refresh.daily_refresh(spark, i.confirmed, i.deaths, i.aliases)


def full_refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published raw table with the clean rows; one row count."""
    return refresh.full_refresh_table(Inputs(spark, data_dir).clean())


def parquet_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the clean table over as Parquet: a new folder each time, which replaces the earlier one for all readers."""
    staged = publish.publish(Inputs(spark, data_dir).clean(), "handoff", "clean_table")
    return staged.read(spark).select(*CLEAN_COLUMNS)


def write_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table partitioned by report month; rows per month."""
    return refresh.write_by_month(Inputs(spark, data_dir).clean())


def backfill_country_range(
    spark: SparkSession,
    data_dir: str,
    start: _dt.date = BACKFILL_START,
    end: _dt.date = BACKFILL_END,
) -> DataFrame:
    """Rebuild one date range of the country table and patch the published one."""
    i = Inputs(spark, data_dir)
    return refresh.backfill_country_range(spark, i.confirmed, i.deaths, i.aliases, start, end)


def prune_published_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Refresh three times into storage of its own, keeping only the last versions of each table."""
    i, layout = Inputs(spark, data_dir), refresh.Layout.of_run()
    stored = refresh.repeated_refresh(spark, i.confirmed, i.deaths, i.aliases, 3, layout, keep)
    current = F.max(F.when(F.col("is_current"), F.col("row_count"))).alias("row_count")
    return stored.groupBy("table_name").agg(F.count("*").cast("int").alias("versions"), current)


def list_published_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice into storage of its own, and list all stored versions with size and age."""
    i = Inputs(spark, data_dir)
    return refresh.repeated_refresh(spark, i.confirmed, i.deaths, i.aliases, 2, refresh.Layout.of_run())


def feed_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV feeds as wide text, each also stored as a table like the Parquet feeds."""
    i = Inputs(spark, data_dir)
    rows = []
    for name in ("confirmed", "deaths"):
        staged = publish.publish(i.landed(name).frame, "landed", f"{name}_feed")
        feed = wide_feed(name, staged.read(spark))
        rows.append(feed.frame.select(F.lit(name).alias("feed"), *feed.id_columns, day_cells(feed).alias("cells")))
    return rows[0].unionByName(rows[1])


# Reports ------------------------------------------------------------------


def weekly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_country_summary(Inputs(spark, data_dir).country())


def monthly_global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_global_summary(Inputs(spark, data_dir).global_())


def country_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_peak_day(Inputs(spark, data_dir).country())


def top_countries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries_daily(Inputs(spark, data_dir).country())


def province_share_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province shares on each country's last day; feeds with the same days need only their last day column for it."""
    i = Inputs(spark, data_dir)
    confirmed, deaths = i.confirmed.in_date_order(), i.deaths.in_date_order()
    if same_days(confirmed, deaths):
        confirmed, deaths = (replace(feed, days=feed.days[-1:]) for feed in (confirmed, deaths))
    return reports.province_share_latest(stage_daily(build_clean_table(confirmed, deaths, i.aliases)))


def correction_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correction_rate_by_country(Inputs(spark, data_dir).country())


def series_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_reconciliation(Inputs(spark, data_dir).clean())


def global_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location sums against the global table, both made from one stored copy of the clean table."""
    staged = publish.stage(Inputs(spark, data_dir).clean(), "raw", "raw_daily")
    clean = staged.read(spark)
    return reports.global_consistency_check(clean, build_global_daily(build_country_daily(stage_daily(clean))))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_kpis(Inputs(spark, data_dir).global_())


def global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.global_trend(Inputs(spark, data_dir).global_())


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_list(Inputs(spark, data_dir).countries())


def default_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_countries(Inputs(spark, data_dir).countries())


def compare_countries(spark: SparkSession, data_dir: str, selected: Sequence[str] | None = None) -> DataFrame:
    i = Inputs(spark, data_dir)
    chosen = reports.default_selection(i.countries()) if selected is None else list(selected)
    return reports.compare_countries(i.country(), chosen)


def latest_rate(spark: SparkSession, data_dir: str, selected: Sequence[str] | None = None) -> DataFrame:
    i = Inputs(spark, data_dir)
    chosen = reports.default_selection(i.countries()) if selected is None else list(selected)
    return reports.latest_rate(i.country(), chosen)


def latest_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_country_rows(Inputs(spark, data_dir).country())


def first_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_corrections(Inputs(spark, data_dir).country())


def count_flagged_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_flagged_countries(Inputs(spark, data_dir).country())


def correction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correction_summary(country_daily(spark, data_dir))


def country_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose report dates have gaps once all landed restatements are applied.

    A country reports on every day column of a feed that lists it and on every day that
    a valid message restates, so no counts are read.
    """
    i = Inputs(spark, data_dir)
    backlog = read_report_updates(spark, i.path("backlog_updates"))
    messages = restatements.keyed(restatements.valid_messages(i.updates.unionByName(backlog)), i.aliases)
    days = messages.select("country_region", "report_date")
    for feed in (i.confirmed, i.deaths):
        listed = clean_feed_locations(feed, i.aliases).select("country_region").distinct()
        days = days.unionByName(listed.select("country_region", F.explode(day_dates(feed.days)).alias("report_date")))
    return reports.date_gaps(days)


def case_death_lag(spark: SparkSession, data_dir: str, max_lag: int = 28) -> DataFrame:
    """How closely each country's new deaths follow its new cases after 0 to ``max_lag`` days."""
    return reports.case_death_lag(Inputs(spark, data_dir).country(), max_lag)


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each country's cases grow or shrink from one generation of infections to the next, with gaps bridged."""
    return reports.reproduction_number(build_country_daily(stage_daily(bridge_missing_counts(spark, data_dir))))


def explain_total_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each country's totals moved from the stored feeds to the files that landed last."""
    i, changes = Inputs(spark, data_dir), []
    for old in (i.confirmed, i.deaths):
        new = i.landed(old.name)
        last, newest = (max(d.date for d in feed.days) for feed in (old, new))
        totals = totals_until(old, i.aliases, before=last), totals_until(new, i.aliases, then=last, after=newest)
        changes.append(reports.total_changes(*totals).select(F.lit(old.name).alias("feed"), "*"))
    return changes[0].unionByName(changes[1])


def nearby_cases(spark: SparkSession, data_dir: str, radius_km: float = 250.0, days: int = 14) -> DataFrame:
    """New cases of the last days around each location, across borders."""
    i = Inputs(spark, data_dir)
    last = max(d.date for d in i.confirmed.days)
    totals = totals_until(i.confirmed, i.aliases, now=last, before=last - _dt.timedelta(days=days))
    return reports.nearby_cases(totals.select(*LOCATION, (F.col("now") - F.col("before")).alias("recent_cases")), radius_km)


# Feed profiles ------------------------------------------------------------


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return profiling.location_coverage(i.confirmed, i.deaths, i.aliases)


def duplicate_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return profiling.duplicate_locations(i.confirmed, i.aliases).unionByName(
        profiling.duplicate_locations(i.deaths, i.aliases)
    )


def late_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return profiling.late_reporting(i.confirmed).unionByName(profiling.late_reporting(i.deaths))


def alias_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.alias_collisions(canonicalize_names(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return profiling.name_variants(profiling.distinct_countries(i.confirmed, i.deaths))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (province, latitude, longitude) per country."""
    i = Inputs(spark, data_dir)
    locations = clean_feed_locations(i.confirmed, i.aliases).unionByName(clean_feed_locations(i.deaths, i.aliases))
    # Hashing a struct skips NULLs, so each field also says whether it is one.
    location = F.struct(*[part for c in ("province_state", "latitude", "longitude") for part in (F.col(c), F.col(c).isNull())])
    return locations.groupBy("country_region").agg(
        F.approx_count_distinct(location, 0.01).cast("double").alias("locations_estimate")
    )


def approx_new_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each country's new cases."""
    country = Inputs(spark, data_dir).country()
    q = F.percentile_approx("new_confirmed", [0.5, 0.9], 10_000)
    return country.groupBy("country_region").agg(q.alias("_q")).select(
        "country_region",
        F.col("_q")[0].cast("bigint").alias("p50_new"),
        F.col("_q")[1].cast("bigint").alias("p90_new"),
    )


# Restatements -------------------------------------------------------------


def latest_update_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).winners()


def as_of_snapshot(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return Inputs(spark, data_dir).winners(as_of)


def update_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages with their first reason; also written to a side table."""
    updates = Inputs(spark, data_dir).updates
    publish.publish(restatements.quarantined_messages(updates), "restatements", "update_quarantine")
    return restatements.quarantined(updates)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return restatements.revision_history(i.updates, i.aliases)


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of each location-day and when it applied, published as ``restatements.count_history``."""
    i = Inputs(spark, data_dir)
    history = restatements.count_history([i.confirmed, i.deaths], i.updates, i.aliases)
    return publish.publish(history, "restatements", "count_history").read(spark)


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.update_lateness(Inputs(spark, data_dir).updates)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.duplicate_deliveries(Inputs(spark, data_dir).updates)


def approx_update_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return restatements.approx_update_keys(i.updates, i.aliases)


def apply_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table with the winning restatements applied; replaces the raw table."""
    i = Inputs(spark, data_dir)
    publish.publish(restatements.quarantined_messages(i.updates), "restatements", "update_quarantine")
    staged = publish.publish(i.updated_clean(), "raw", "raw_daily")
    return staged.read(spark).select(*CLEAN_COLUMNS)


def incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and global tables after restatements; countries without any keep their stored rows."""
    i = Inputs(spark, data_dir)
    return refresh.refresh_marts(spark, i.confirmed, i.deaths, i.aliases, i.updates)


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past counts that differ between the stored feeds and the files that landed last."""
    i = Inputs(spark, data_dir)
    confirmed = restatements.rewritten_counts(i.confirmed, i.landed("confirmed"), i.aliases)
    return confirmed.unionByName(restatements.rewritten_counts(i.deaths, i.landed("deaths"), i.aliases))


def reconcile_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table with locations joined that the feeds place at different coordinates."""
    i = Inputs(spark, data_dir)
    return build_clean_table(i.confirmed, i.deaths, i.aliases, reconcile=True)


def changed_country_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days whose values change when restatements are applied."""
    i = Inputs(spark, data_dir)
    touched = restatements.stored(refresh.restated_countries(i.updates, i.aliases))
    stored = refresh.base_country_table(spark, i.confirmed, i.deaths, i.aliases).join(touched, "country_region", "left_semi")
    restated = refresh.restated_country_rows(i.confirmed, i.deaths, i.aliases, i.updates, touched)
    compared = F.struct("cumulative_confirmed", "cumulative_deaths", "new_confirmed", "new_deaths", "had_data_correction")
    before, after = (
        rows.select(
            "country_region", "report_date", F.col("cumulative_confirmed").alias(f"confirmed_{when}"),
            F.col("cumulative_deaths").alias(f"deaths_{when}"), compared.alias(f"_{when[0]}"),
        )
        for rows, when in ((stored, "before"), (restated, "after"))
    )
    joined = before.join(after, ["country_region", "report_date"], "full")
    change = (
        F.when(F.col("_b").isNull(), "added")
        .when(F.col("_a").isNull(), "removed")
        .when(~F.col("_a").eqNullSafe(F.col("_b")), "changed")
    )
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "country_region", "report_date", "confirmed_before", "confirmed_after", "deaths_before", "deaths_after", "change"
        )
    )


def restatement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and country: winning keys that add, change or keep a value."""
    i = Inputs(spark, data_dir)
    winners = i.winners()
    effects = [
        restatements.restatement_effects(feed, i.aliases, restatements.feed_winners(winners, feed.name)) for feed in (i.confirmed, i.deaths)
    ]
    return restatements.restatement_summary(effects[0].unionByName(effects[1]))




# Streaming ----------------------------------------------------------------


def _stream_folders(spark: SparkSession, name: str, source: str) -> "streams.StreamFolders":
    """Folders of one stream and source, the same on every run, so that a new run resumes."""
    return streams.StreamFolders(f"{checkpoint_dir(spark)}/streams/{name}/{sha256(source.encode()).hexdigest()[:16]}")


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restatement stream over the landed messages; its final state."""
    i = Inputs(spark, data_dir)
    folders = _stream_folders(spark, "latest_values", i.path("report_updates"))
    for query in streams.run_latest_values(spark, streams.file_glob(i.path("report_updates")), i.aliases, folders):
        query.awaitTermination()
    return streams.latest_values_state(spark, folders)


def stream_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the message-count stream over the landed messages; its final state."""
    i = Inputs(spark, data_dir)
    folders = _stream_folders(spark, "update_counts", i.path("report_updates"))
    streams.run_update_counts(spark, streams.file_glob(i.path("report_updates")), folders).awaitTermination()
    return streams.update_counts_state(spark, folders)


# Analytics ----------------------------------------------------------------


def monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest non-decreasing running total per measure and location."""
    i = Inputs(spark, data_dir)
    return repair.repair_feed(i.confirmed, i.aliases).unionByName(repair.repair_feed(i.deaths, i.aliases))


def daily_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each location-day's daily changes are for its series."""
    i = Inputs(spark, data_dir)
    return analytics.feed_anomaly_scores(i.confirmed, i.deaths, i.aliases)


def forecast_country_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 14 days of new cases per country from a recent linear trend."""
    return analytics.forecast_new_cases(Inputs(spark, data_dir).country())


def cluster_country_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of countries with similar normalised new-case curves."""
    return analytics.cluster_curves(Inputs(spark, data_dir).country())
