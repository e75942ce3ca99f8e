"""Landed restatements: validation, winning values, history and overlay.

A restatement message sets one location-day of one feed to a new running
total.  Messages can arrive twice (same ``update_id``, same values), out of
publication order, years after the day they restate, or malformed.  The
operators here keep malformed messages out, count each message once, pick the
winner per key (latest ``published_at``, ties to the larger ``update_id``) and
overlay the winners onto the feeds' long values.

Every per-key result is a ``groupBy`` with ``max_by``/``min_by`` and counts,
which Spark pre-aggregates on each executor, so a key or a message repeated
many times is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import parse_count
from tallyframe.functions.rates import utc_date
from tallyframe.operators import reshape, series
from tallyframe.operators.reshape import CELLS, day_dates, fill_province, with_canonical_country
from tallyframe.schema import CLEAN_COLUMNS, LOCATION, MEASURES, UPDATE_KEY
from tallyframe.session import checkpoint_dir
from tallyframe.sources.feeds import WideFeed

# Reasons a message is refused, in the order they are tested.
QUARANTINE_REASONS = ("bad_feed", "null_country", "bad_coordinates", "negative_count")


def quarantine_reason(feeds: Sequence[str] = MEASURES) -> Column:
    """The first rule a message breaks, or NULL for a valid message."""
    bad_lat = F.coalesce(~F.col("latitude").between(-90, 90), F.lit(False))
    bad_lon = F.coalesce(~F.col("longitude").between(-180, 180), F.lit(False))
    return (
        F.when(~F.coalesce(F.col("feed").isin(*feeds), F.lit(False)), F.lit("bad_feed"))
        .when(F.col("country_region").isNull(), F.lit("null_country"))
        .when(bad_lat | bad_lon, F.lit("bad_coordinates"))
        .when(F.coalesce(F.col("cumulative") < 0, F.lit(False)), F.lit("negative_count"))
    )


def valid_messages(updates: DataFrame) -> DataFrame:
    """Valid messages, each counted once (copies share every value)."""
    return updates.where(quarantine_reason().isNull()).dropDuplicates(["update_id"])


def quarantined(updates: DataFrame) -> DataFrame:
    """One row per distinct invalid message: update_id and the first reason."""
    return (
        updates.select("update_id", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["update_id"])
    )


def quarantined_messages(updates: DataFrame) -> DataFrame:
    """Invalid messages with all their columns and reason, for a side table."""
    return updates.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull()).dropDuplicates(
        ["update_id"]
    )


def keyed(messages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Messages with their key columns cleaned as the feeds are."""
    filled = messages.withColumn("province_state", fill_province(F.col("province_state")))
    return with_canonical_country(filled, aliases)


def winning_values(messages: DataFrame) -> DataFrame:
    """Per key: the winner's cumulative, published_at and update_id, and revisions."""
    order = F.struct("published_at", "update_id")
    agg = messages.groupBy(*UPDATE_KEY).agg(
        F.max_by(F.struct("cumulative", "published_at", "update_id"), order).alias("_win"),
        F.count(F.lit(1)).cast("bigint").alias("revisions"),
    )
    return agg.select(
        *UPDATE_KEY,
        F.col("_win.cumulative").alias("cumulative"),
        F.col("_win.published_at").alias("published_at"),
        F.col("_win.update_id").alias("update_id"),
        "revisions",
    )


def latest_update_values(updates: DataFrame, aliases: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Winning restated value per feed, location and day.

    With ``as_of``, only messages published at or before that instant count.
    """
    valid = valid_messages(updates)
    if as_of is not None:
        valid = valid.where(F.col("published_at") <= F.lit(as_of))
    return winning_values(keyed(valid, aliases))


def revision_history(updates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per key: revisions, first and final values, and whether they differ."""
    messages = keyed(valid_messages(updates), aliases)
    order = F.struct("published_at", "update_id")
    agg = messages.groupBy(*UPDATE_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("revisions"),
        F.min_by(F.struct("cumulative"), order).alias("_first"),
        F.max_by(F.struct("cumulative"), order).alias("_final"),
    )
    return agg.select(
        *UPDATE_KEY,
        "revisions",
        F.col("_first.cumulative").alias("first_value"),
        F.col("_final.cumulative").alias("final_value"),
        (~F.col("_first.cumulative").eqNullSafe(F.col("_final.cumulative"))).alias("changed"),
    )


def count_history(feeds: Sequence[WideFeed], updates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every value that a location-day has had, with the period in which it applied.

    The feed's own count comes first, without a start; each later message that
    changes the value ends one period and starts the next.  Of messages with equal
    publication times the greatest ``update_id`` counts, and of repeated feed rows the largest count.
    Counts of days without a message stay in the feeds' wide rows until they are written; only the
    others are compared with the messages as long rows.
    """
    messages = keyed(valid_messages(updates), aliases).select(*UPDATE_KEY, "cumulative", F.col("published_at").alias("valid_from"), "update_id")
    events, untouched = messages, []
    for feed in feeds:
        feed = feed.in_date_order()
        restated = feed_winners(messages, feed.name).groupBy(*LOCATION).agg(F.collect_set("report_date").alias("_restated"))
        both = series.with_counts(reshape.clean_wide(feed, aliases)).unionByName(restated, allowMissingColumns=True)
        partitions = series.exploded_partitions(feed.frame, days=len(feed.days))
        located = both.repartition(partitions, *LOCATION).groupBy(*LOCATION).agg(
            F.collect_list(CELLS).alias("_rows"), F.flatten(F.collect_list("_restated")).alias("_restated")
        ).where(F.size("_rows") > 0)
        largest = F.aggregate(F.slice("_rows", 2, F.size("_rows")), F.col("_rows")[0], lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y)))
        located = located.select(F.lit(feed.name).alias("feed"), *LOCATION, "_restated", F.when(F.size("_rows") == 1, F.col("_rows")[0]).otherwise(largest).alias(CELLS))
        days = day_dates(feed.days)
        own = F.filter(F.transform("_restated", lambda day: F.struct(day.alias("report_date"), F.array_position(days, day).cast("int").alias("_place"))), lambda one: one["_place"] > 0)
        own = located.select("feed", *LOCATION, CELLS, F.inline(own)).select(*UPDATE_KEY, F.get(CELLS, F.col("_place") - 1).alias("cumulative"))
        events = events.unionByName(own, allowMissingColumns=True)
        rest = located.select("feed", *LOCATION, CELLS, "_restated", F.posexplode(days).alias("_pos", "report_date"))
        never = F.lit(None).cast("timestamp")
        untouched.append(rest.where(~F.array_contains("_restated", F.col("report_date"))).select(
            *UPDATE_KEY, F.get(CELLS, F.col("_pos")).alias("cumulative"), never.alias("valid_from"), never.alias("valid_to")
        ))
    last = F.max_by(F.struct("cumulative"), "update_id")["cumulative"]
    values = events.repartition(*UPDATE_KEY).groupBy(*UPDATE_KEY, "valid_from").agg(
        F.when(F.col("valid_from").isNull(), F.max("cumulative")).otherwise(last).alias("cumulative")
    )
    in_time = Window.partitionBy(*UPDATE_KEY).orderBy(F.col("valid_from").asc_nulls_first())
    changed = ~F.struct("cumulative").eqNullSafe(F.lag(F.struct("cumulative")).over(in_time))
    history = values.withColumn("_changed", changed).where("_changed").select(
        *UPDATE_KEY, "cumulative", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")
    )
    for rows in untouched:
        history = history.unionByName(rows)
    return history


def update_lateness(updates: DataFrame) -> DataFrame:
    """Messages per feed and days between the reported day and publication."""
    lateness = F.date_diff(utc_date(F.col("published_at")), F.col("report_date")).cast("int")
    return (
        valid_messages(updates)
        .groupBy("feed", lateness.alias("lateness_days"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
    )


def duplicate_deliveries(updates: DataFrame) -> DataFrame:
    """Messages delivered more than once, with copies and whether they agree."""
    row = F.struct(*[F.col(c) for c in updates.columns])
    agg = updates.groupBy("update_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return agg.where(F.col("copies") > 1).select(
        "update_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def approx_update_keys(updates: DataFrame, aliases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct restated location-days per feed (HyperLogLog++)."""
    messages = keyed(valid_messages(updates), aliases)
    # Hashing a struct skips NULLs, so each field also says whether it is one.
    key = F.struct(*[part for c in UPDATE_KEY if c != "feed" for part in (F.col(c), F.col(c).isNull())])
    return messages.groupBy("feed").agg(F.approx_count_distinct(key, rsd).cast("double").alias("keys_estimate"))


def _null_safe(left: Sequence[str], right: Sequence[str]) -> Column:
    cond = None
    for a, b in zip(left, right):
        term = F.col(a).eqNullSafe(F.col(b))
        cond = term if cond is None else cond & term
    return cond


def overlay(long_values: DataFrame, winners: DataFrame, value: str) -> DataFrame:
    """Replace matching location-days by their winning value and add new ones.

    ``long_values`` has the four location columns, ``date`` and ``value``;
    ``winners`` is one feed's winning values.  A winner replaces the value of
    every matching row, even with NULL; a winner with no matching row becomes
    a new row.  Both cases come out of one full outer join: winners are unique
    per key, so the join never multiplies feed rows.
    """
    keys = [*LOCATION, "date"]
    feed = long_values.select(*[F.col(k).alias(f"_f_{k}") for k in keys], F.col(value).alias("_f_value"))
    w = winners.select(
        *[F.col(k).alias(f"_w_{k}") for k in LOCATION],
        F.col("report_date").alias("_w_date"),
        F.col("cumulative").alias("_w_value"),
        F.lit(True).alias("_w_hit"),
    )
    # The feed side is exploded from wide rows, so Spark's size estimate of it
    # is far too small; a sort-merge join keeps it from being broadcast.
    joined = feed.hint("merge").join(w, _null_safe([f"_f_{k}" for k in keys], [f"_w_{k}" for k in keys]), "full")
    hit = F.coalesce(F.col("_w_hit"), F.lit(False))
    return joined.select(
        *[F.when(hit, F.col(f"_w_{k}")).otherwise(F.col(f"_f_{k}")).alias(k) for k in keys],
        F.when(hit, F.col("_w_value")).otherwise(F.col("_f_value")).alias(value),
    )


def feed_winners(winners: DataFrame, feed: str) -> DataFrame:
    return winners.where(F.col("feed") == feed)


def restatement_effects(feed: WideFeed, aliases: DataFrame, winners: DataFrame) -> DataFrame:
    """Per winning key of one feed: whether it adds a row, changes one, or neither.

    Winners are gathered by location, at most one per day, and compared with the cells at their days'
    places in the feed's wide rows.  So what is exploded grows with the messages, not with the feed's days.
    """
    days = day_dates(feed.days)
    wanted = winners.groupBy("feed", *LOCATION).agg(F.collect_list(F.struct("report_date", "cumulative")).alias("_wanted"))
    rows = reshape.clean_wide(feed, aliases).select(*[F.col(k).alias(f"_f_{k}") for k in LOCATION], CELLS)
    joined = wanted.join(rows, _null_safe(LOCATION, [f"_f_{k}" for k in LOCATION]), "left")

    def compared(winner: Column) -> Column:
        place = F.array_position(days, winner["report_date"]).cast("int")
        value = parse_count(F.get(CELLS, place - 1))
        known = F.col(CELLS).isNotNull() & (place > 0)
        changed = known & ~value.eqNullSafe(winner["cumulative"])
        return F.struct(winner["report_date"].alias("report_date"), known.alias("known"), changed.alias("changed"))

    effects = joined.select("feed", *LOCATION, F.inline(F.transform("_wanted", compared)))
    # A location on several rows of the feed changes when any of them does.
    per_key = effects.groupBy("feed", *LOCATION, "report_date").agg(F.bool_or("known").alias("known"), F.bool_or("changed").alias("is_changed"))
    return per_key.select("feed", "country_region", (~F.col("known")).alias("is_new"), "is_changed")


def restatement_summary(effects: DataFrame) -> DataFrame:
    """Per feed and country: winning keys, new, changed and unchanged keys."""
    return effects.groupBy("feed", "country_region").agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if("is_new").cast("bigint").alias("new_keys"),
        F.count_if("is_changed").cast("bigint").alias("changed_keys"),
        F.count_if(~F.col("is_new") & ~F.col("is_changed")).cast("bigint").alias("unchanged_keys"),
    )


def _placed_winners(confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, winners: DataFrame) -> DataFrame:
    """Winners gathered by feed and location, and which feeds list that location; stored, so that they are resolved once.

    ``_map`` has the counts that belong into the location's cells, by place, and ``_extra`` those on days or locations
    without a cell.
    """
    dates = day_dates(confirmed.days)
    value = F.struct("report_date", F.array_position(dates, F.col("report_date")).cast("int").alias("_pos"), "cumulative")
    gathered = winners.groupBy("feed", *LOCATION).agg(F.collect_list(value).alias("_values"))
    for name, feed in zip(MEASURES, (confirmed, deaths)):
        listed = reshape.clean_locations(feed, aliases).select(*[F.col(k).alias(f"_f_{k}") for k in LOCATION]).distinct()
        joined = gathered.join(listed.withColumn("_listed", F.lit(True)), _null_safe(LOCATION, [f"_f_{k}" for k in LOCATION]), "left")
        gathered = joined.select(*gathered.columns, F.col("_listed").isNotNull().alias(f"_in_{name}"))
    known = F.col("_in_confirmed") | F.col("_in_deaths")
    on_grid = F.when(known, F.filter("_values", lambda v: v["_pos"] > 0)).otherwise(F.array().cast("array<struct<report_date:date,_pos:int,cumulative:bigint>>"))
    off_grid = F.when(known, F.filter("_values", lambda v: v["_pos"] == 0)).otherwise(F.col("_values"))
    return stored(gathered.select(
        "feed", *LOCATION, "_in_confirmed", "_in_deaths",
        F.map_from_entries(F.transform(on_grid, lambda v: F.struct(v["_pos"], v["cumulative"]))).alias("_map"), off_grid.alias("_extra"),
    ))


def stored(rows: DataFrame) -> DataFrame:
    """Rows computed once and kept as a checkpoint."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _grid_overlay(size: int, own: DataFrame, winners: DataFrame, listed: str):
    """Split one feed's placed winners into cell overlays, synthetic rows and extra rows.

    Returns ``(wide, extra)``: the feed's cleaned wide rows with winning
    values written into their cells (plus one synthetic row for each location
    the feed lacks but the other feed has), and the winners that fall outside
    the day grid or on locations neither feed has, as long rows.
    """
    extra = winners.select(*LOCATION, F.inline("_extra")).select(*LOCATION, F.col("report_date").alias("date"), "cumulative")
    cells = winners.where(F.size("_map") > 0)
    maps = cells.where(F.col(listed)).select(*[F.col(k).alias(f"_m_{k}") for k in LOCATION], "_map")
    # The maps are the small side; hashing them spares sorting the wide rows.
    joined = own.join(maps.hint("shuffle_hash"), _null_safe(LOCATION, [f"_m_{k}" for k in LOCATION]), "left")
    overlaid = F.when(
        F.col("_map").isNull(), F.col(CELLS)
    ).otherwise(
        F.transform(
            F.col(CELLS),
            lambda x, i: F.when(F.map_contains_key(F.col("_map"), i + 1), F.element_at(F.col("_map"), i + 1)).otherwise(x),
        )
    )
    updated = joined.select(*LOCATION, overlaid.alias(CELLS))
    synthetic = cells.where(~F.col(listed)).select(
        *LOCATION,
        F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.try_element_at(F.col("_map"), i)).alias(CELLS),
    )
    return updated.unionByName(synthetic), extra


def _of_countries(rows: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Rows of the listed countries, null matching null; all rows without a list."""
    if countries is None:
        return rows
    listed = countries.select(F.col("country_region").alias("_listed"))
    return rows.join(listed, F.col("country_region").eqNullSafe(F.col("_listed")), "left_semi")


def apply_to_feeds(
    confirmed: WideFeed,
    deaths: WideFeed,
    aliases: DataFrame,
    winners: DataFrame,
    flag_on: Sequence[str] = ("confirmed", "deaths"),
    block_days: int = series.BLOCK_DAYS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Clean table with the winning restatements applied to both feeds.

    With ``only``, a table of countries in ``country_region``, rows of other countries are left out while still wide.

    When both feeds list the same days, winners are written into the wide
    rows before the join, so the long table is built once and never shuffled;
    only winners off the day grid (or on locations no feed has) become extra
    long rows, joined among themselves and placed in the same blocks of days.
    Otherwise the long-form overlay and join are used.
    """
    confirmed, deaths = confirmed.in_date_order(), deaths.in_date_order()
    if not series.same_days(confirmed, deaths):
        c = overlay(reshape.long_values(confirmed, aliases, "cumulative_confirmed"), feed_winners(winners, "confirmed"), "cumulative_confirmed")
        d = overlay(reshape.long_values(deaths, aliases, "cumulative_deaths"), feed_winners(winners, "deaths"), "cumulative_deaths")
        return series.split_day_changes(_of_countries(series.merge_long(c, d), only), flag_on).select(*CLEAN_COLUMNS)

    c_clean, d_clean = (series.with_counts(_of_countries(reshape.clean_wide(feed, aliases), only)) for feed in (confirmed, deaths))
    placed = _placed_winners(confirmed, deaths, aliases, winners)
    c_wide, c_extra = _grid_overlay(len(confirmed.days), c_clean, feed_winners(placed, "confirmed"), "_in_confirmed")
    d_wide, d_extra = _grid_overlay(len(deaths.days), d_clean, feed_winners(placed, "deaths"), "_in_deaths")
    extra = series.merge_long(
        c_extra.withColumnRenamed("cumulative", "cumulative_confirmed"),
        d_extra.withColumnRenamed("cumulative", "cumulative_deaths"),
    )
    locations = [reshape.clean_locations(feed, aliases).select(*series.SERIES_KEYS) for feed in (confirmed, deaths)]
    # Stored, so that both uses of the extra rows see one plan, and Spark shuffles the blocks of days once.
    extra = stored(series.place_in_blocks(extra, confirmed.days, locations[0].unionByName(locations[1]), block_days))
    partitions = series.exploded_partitions(confirmed.frame, deaths.frame, days=len(confirmed.days))
    return series.changes_from_wide(
        c_wide, d_wide, confirmed.days, partitions, flag_on, extra, block_days=block_days
    ).select(*CLEAN_COLUMNS)


def rewritten_counts(old: WideFeed, new: WideFeed, aliases: DataFrame) -> DataFrame:
    """Every location-day whose count differs between two versions of one feed.

    Only days with a column in both versions are compared.  Of repeated locations the largest count
    holds, and a location that a version lacks has none there.  Rows are partitioned
    by location while still wide, so the long rows are compared where they are made.
    """
    shared = {d.date for d in old.days} & {d.date for d in new.days}

    def cells(feed: WideFeed, is_new: bool) -> DataFrame:
        days = tuple(d for d in feed.in_date_order().days if d.date in shared)
        return reshape.clean_wide(replace(feed, days=days), aliases).withColumn("_new", F.lit(is_new))

    both = cells(old, False).unionByName(cells(new, True))
    partitions = series.exploded_partitions(old.frame, new.frame, days=len(shared))
    days = tuple(d for d in old.in_date_order().days if d.date in shared)
    long = reshape.explode_days(both.repartition(partitions, *LOCATION), days, [(CELLS, "value")], [*LOCATION, "_new"])
    compared = long.groupBy(*LOCATION, "date").agg(
        F.max(F.when(~F.col("_new"), F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("_new"), F.col("value"))).alias("new_value"),
    )
    differing = compared.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return differing.select(F.lit(old.name).alias("feed"), *LOCATION, "date", "old_value", "new_value")
