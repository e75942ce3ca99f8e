"""Merging the two measures and turning running totals into daily changes.

The clean table is built with as little shuffling of long rows as possible:

1. Both feeds are cleaned while still wide (one row per location).
2. Their counts are parsed and cut into blocks of days, which also carry the day
   before their first, and the blocks are partitioned by series and block.  No
   task holds a whole series, however many rows it has.  The partition
   count is sized to the exploded rows.
3. Within a partition, both feeds' blocks are joined on the location, NULL matching
   NULL, and each is placed beside the block before it in its series.
4. The days are exploded last: a daily change is taken between two arrays, so
   no long row is shuffled or sorted.

When the two feeds do not list the same days, merging wide rows would pair
days that are not shared; the long form is then joined on location and date,
and its changes are taken per series and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import MISSING_TOKENS, HeaderDate, parse_count
from tallyframe.operators.reshape import CELLS, clean_wide, day_dates, explode_days, long_values
from tallyframe.schema import CLEAN_COLUMNS, LOCATION
from tallyframe.sources.feeds import WideFeed

SERIES_KEYS = ("country_region", "province_state")
ORDER_KEYS = ("date", "latitude", "longitude")


def _null_safe_on(left: Sequence[str], right: Sequence[str]) -> Column:
    cond = None
    for lcol, rcol in zip(left, right):
        term = F.col(lcol).eqNullSafe(F.col(rcol))
        cond = term if cond is None else cond & term
    return cond


def full_outer_merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_values: Sequence[str],
    right_values: Sequence[str],
) -> DataFrame:
    """Full outer equi-join on ``keys`` with NULL matching NULL.

    Each key column appears once; repeated keys multiply (m x n rows).  The
    sort-merge hint keeps Spark from broadcasting a side whose size it cannot
    know in advance.
    """
    lk = [f"_l_{k}" for k in keys]
    rk = [f"_r_{k}" for k in keys]
    lsel = left.select(*[F.col(k).alias(a) for k, a in zip(keys, lk)], *left_values)
    rsel = right.select(*[F.col(k).alias(a) for k, a in zip(keys, rk)], *right_values)
    joined = lsel.hint("merge").join(rsel, _null_safe_on(lk, rk), "full")
    return joined.select(
        *[F.coalesce(F.col(a), F.col(b)).alias(k) for k, a, b in zip(keys, lk, rk)],
        *left_values,
        *right_values,
    )


def partition_count(df: DataFrame) -> int:
    """Partitions for series-partitioned data: the session's shuffle setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_wide(confirmed: DataFrame, deaths: DataFrame) -> DataFrame:
    """Join cleaned wide feeds on location (NULL matching NULL)."""
    c = confirmed.withColumnRenamed(CELLS, "_c_cells")
    d = deaths.withColumnRenamed(CELLS, "_d_cells")
    return full_outer_merge(c, d, LOCATION, ["_c_cells"], ["_d_cells"])


def merge_long(confirmed_long: DataFrame, deaths_long: DataFrame) -> DataFrame:
    """Join long confirmed and deaths values on location and date.

    Columns: the four location columns, date, cumulative_confirmed and
    cumulative_deaths.  A location-day in one feed only gets NULL for the other.
    """
    merged = full_outer_merge(
        confirmed_long,
        deaths_long,
        [*LOCATION, "date"],
        ["cumulative_confirmed"],
        ["cumulative_deaths"],
    )
    return merged.select(*LOCATION, "date", "cumulative_confirmed", "cumulative_deaths")


def reconciled_coordinates(confirmed: DataFrame, deaths: DataFrame) -> DataFrame:
    """Cleaned deaths rows, moved to the confirmed feed's coordinates where that is certain.

    A country and province is moved when each feed has exactly one pair of coordinates
    for it and the pairs differ.  NULL counts as a value.
    """
    pair = F.struct("latitude", "longitude")

    def single_pairs(feed: DataFrame, name: str) -> DataFrame:
        ends = feed.groupBy(*SERIES_KEYS).agg(F.min(pair).alias(name), F.max(pair).alias("_last"))
        return ends.where(F.col(name).eqNullSafe(F.col("_last"))).select(*[F.col(k).alias(f"{name}_{k}") for k in SERIES_KEYS], name)

    sides = [[f"{name}_{k}" for k in SERIES_KEYS] for name in ("_to", "_from")]
    moves = single_pairs(confirmed, "_to").join(single_pairs(deaths, "_from"), _null_safe_on(*sides))
    moves = moves.where(~F.col("_to").eqNullSafe(F.col("_from"))).select(*sides[0], "_to")
    joined = deaths.join(moves, _null_safe_on(SERIES_KEYS, sides[0]), "left")
    moved = {c: F.when(F.col("_to").isNull(), F.col(c)).otherwise(F.col("_to")[c]) for c in ("latitude", "longitude")}
    return joined.withColumns(moved).select(*deaths.columns)


def known_counts(cells: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Day index, text and count of the cells that hold a count, in order."""
    numbered = F.transform(cells, lambda cell, i: F.struct(i.alias("day"), cell.alias("cell"), parse_count(cell, tokens).alias("count")))
    return F.filter(numbered, lambda known: known["count"].isNotNull())


def bridged_cells(cells: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Day cells with each missing count replaced by the latest earlier one; those before the first stay missing."""

    def repeated(known: Column) -> Column:
        until = lambda i: F.coalesce(F.get(known, i + 1)["day"], F.size(cells))
        runs = F.transform(known, lambda one, i: F.array_repeat(one["cell"], until(i) - one["day"]))
        before = F.array_repeat(F.lit(None).cast("string"), F.coalesce(F.get(known, F.lit(0))["day"], F.size(cells)))
        return F.concat(before, F.flatten(runs))

    return F.element_at(F.transform(F.array(known_counts(cells, tokens)), repeated), 1)


def totals_until(feed: WideFeed, aliases: DataFrame, **until: dt.date) -> DataFrame:
    """Running totals of every location on some days, each as a column of the given name.

    A total is the location's largest count on that day or on the latest earlier day with one, else 0.  The feed is read
    once for all days, and earlier cells are parsed only in rows without a count on the day itself.
    """
    ordered = feed.in_date_order()

    def latest(last: dt.date) -> Column:
        days = sum(d.date <= last for d in ordered.days)
        count = parse_count(F.get(CELLS, F.lit(days - 1)))
        known = F.transform(known_counts(F.slice(CELLS, 1, days)), lambda one: F.struct(one["day"].alias("day"), one["count"].alias("count")))
        none = F.array(F.struct(F.lit(-1).alias("day"), F.lit(0).cast("bigint").alias("count")))
        return F.when(count.isNotNull(), F.struct(F.lit(days - 1).alias("day"), count.alias("count"))).otherwise(F.element_at(F.concat(none, known), -1))

    rows = clean_wide(ordered, aliases).select(*LOCATION, *[latest(last).alias(name) for name, last in until.items()])
    return rows.groupBy(*LOCATION).agg(*[F.max(name)["count"].alias(name) for name in until])


def merge_measures(
    confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """One row per location and day with both running totals.

    Uses the wide join when both feeds list the same days, which gives the
    same rows as the long join with far less data moved.
    """
    if same_days(confirmed, deaths):
        merged = join_wide(clean_wide(confirmed, aliases, tokens), clean_wide(deaths, aliases, tokens))
        return explode_days(
            merged,
            confirmed.days,
            [("_c_cells", "cumulative_confirmed"), ("_d_cells", "cumulative_deaths")],
            LOCATION,
            tokens,
        )
    c = long_values(confirmed, aliases, "cumulative_confirmed", tokens)
    d = long_values(deaths, aliases, "cumulative_deaths", tokens)
    return merge_long(c, d)


def same_days(confirmed: WideFeed, deaths: WideFeed) -> bool:
    return [d.date for d in confirmed.days] == [d.date for d in deaths.days]


def series_window(tiebreak: Sequence[str] = (), keys: Sequence[str] = SERIES_KEYS) -> Window:
    """Rows of one series (country, province) in date, latitude, longitude order.

    NULL coordinates sort first.  ``tiebreak`` columns make the order total
    when a location repeats on the same day.
    """
    order = [F.col(c).asc_nulls_first() for c in (*ORDER_KEYS, *tiebreak)]
    return Window.partitionBy(*keys).orderBy(*order)


def daily_change(cumulative: Column, window: Window) -> Column:
    """Running total minus the previous row's, or the total itself when that is NULL.

    The fallback covers the first row and any row next to a missing count.
    Negative changes (retroactive corrections) are kept as they are.
    """
    return F.coalesce(cumulative - F.lag(cumulative).over(window), cumulative)


def correction_flag(*changes: Column) -> Column:
    """True when any given daily change is below 0; a NULL change counts as no."""
    flag = F.lit(False)
    for change in changes:
        flag = flag | F.coalesce(change < 0, F.lit(False))
    return flag


def with_daily_changes(
    merged: DataFrame, flag_on: Sequence[str] = ("confirmed", "deaths"), keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add new_confirmed, new_deaths and is_data_correction to merged totals.

    Rows with equal ``keys`` are one series, or one block of its days.
    ``flag_on`` names the measures whose drops set the flag: both by default;
    ``("deaths",)`` flags on deaths alone.
    """
    w = series_window(("cumulative_confirmed", "cumulative_deaths"), keys)
    df = merged.withColumns(
        {
            "new_confirmed": daily_change(F.col("cumulative_confirmed"), w),
            "new_deaths": daily_change(F.col("cumulative_deaths"), w),
        }
    )
    unknown = set(flag_on) - {"confirmed", "deaths"}
    if unknown:
        raise ValueError(f"unknown measures in flag_on: {sorted(unknown)}")
    return df.withColumn("is_data_correction", correction_flag(*[F.col(f"new_{m}") for m in flag_on]))


# Long rows per partition the explode and window are sized for (a few hundred MB).
TARGET_ROWS_PER_PARTITION = 2_000_000

# Days of a series that one window handles.
BLOCK_DAYS = 32

# Groups that the series of one country are dealt into.  Series of a group share a task for each block of days, so a
# country and day has at most so many partial sums to shuffle, while a large country still spreads over many tasks.
SERIES_GROUPS = 16


def exploded_partitions(*feeds: DataFrame, days: int, rows_per_partition: int = TARGET_ROWS_PER_PARTITION) -> int:
    """Partitions for the exploded rows: at least the session's shuffle setting.

    Counted on the feeds' rows, since every wide row becomes ``days`` long
    rows after the explode, inside the task that holds it.
    """
    long_rows = max(feed.count() for feed in feeds) * days
    return max(partition_count(feeds[0]), -(-long_rows // rows_per_partition))


def explode_blocks(
    wide: DataFrame,
    days: Sequence[HeaderDate],
    cells: Sequence[tuple[str, str]],
    partitions: int,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    block_days: int = BLOCK_DAYS,
    carry: int = 1,
) -> DataFrame:
    """Long rows of wide rows, partitioned by series and block of days.

    ``days`` ascend.  Every wide row is cut into blocks of ``block_days`` cells before it is
    shuffled, and each block also carries the ``carry`` days before its first (the day before, by default).  So a window
    over a series and block (``_block``, the index of its first day) sees all it needs, however
    many rows the series has.  Carried rows are marked ``_carried``.
    """
    starts = F.array(*[F.lit(i) for i in range(0, len(days), block_days)]).cast("array<int>")
    blocks = wide.select(*LOCATION, *[c for c, _ in cells], F.explode(starts).alias("_block"))
    first = F.greatest(F.col("_block") + 1 - carry, F.lit(1))
    length = F.col("_block") + block_days + 1 - first
    cut = blocks.select(*LOCATION, "_block", *[F.slice(c, first, length).alias(c) for c, _ in cells])
    rows = cut.repartition(partitions, *SERIES_KEYS, "_block").select(
        *LOCATION, "_block", *[c for c, _ in cells], F.posexplode(F.slice(day_dates(days), first, length)).alias("_pos", "date")
    )
    return rows.select(
        *LOCATION,
        "date",
        *[parse_count(F.col(c)[F.col("_pos")], tokens).alias(name) for c, name in cells],
        "_block",
        (F.col("_pos") < F.col("_block") + 1 - first).alias("_carried"),
    )


def place_in_blocks(
    rows: DataFrame, days: Sequence[HeaderDate], feed_series: DataFrame, block_days: int = BLOCK_DAYS
) -> DataFrame:
    """Put long rows that no feed cell holds into the blocks of ``explode_blocks``.

    A row belongs to the block of the latest day column up to its date.  One dated since
    the last day of a block is also carried into the next.  A series without any row
    in ``feed_series`` has no day columns to carry, so it stays in one block of its own.
    """
    known = feed_series.select(*[F.col(k).alias(f"_s_{k}") for k in SERIES_KEYS]).distinct().withColumn("_known", F.lit(bool(days)))
    joined = rows.join(known, _null_safe_on(SERIES_KEYS, [f"_s_{k}" for k in SERIES_KEYS]), "left")
    latest = F.greatest(F.size(F.filter(day_dates(days), lambda day: day <= F.col("date"))) - 1, F.lit(0))
    own = F.struct((latest - latest % block_days).alias("_block"), F.lit(False).alias("_carried"))
    following = F.struct((latest + 1).alias("_block"), F.lit(True).alias("_carried"))
    carries = (latest % block_days == block_days - 1) & (latest + 1 < len(days))
    alone = F.struct(F.lit(-1).alias("_block"), F.lit(False).alias("_carried"))
    places = F.when(F.col("_known").isNull() | ~F.col("_known"), F.array(alone)).when(carries, F.array(own, following)).otherwise(F.array(own))
    return joined.select(*rows.columns, F.inline(places))


def split_day_changes(
    rows: DataFrame, flag_on: Sequence[str] = ("confirmed", "deaths"), partitions: int | None = None
) -> DataFrame:
    """Daily changes of long rows in any layout, computed per (series, day).

    Within a day, rows are ordered by latitude and longitude and the change is
    taken from the previous row of that day.  The first row of a day takes the
    last row of the series' previous day, looked up in a table with one row
    per series and day.  The order and the results are those of the
    series-wide window.
    """
    day_keys = [*SERIES_KEYS, "date"]
    within = ("latitude", "longitude", "cumulative_confirmed", "cumulative_deaths")
    spread = rows.repartition(partitions or partition_count(rows), *day_keys)
    w_day = Window.partitionBy(*day_keys).orderBy(*[F.col(c).asc_nulls_first() for c in within])
    ranked = spread.select(
        "*",
        F.row_number().over(w_day).alias("_rn"),
        F.lag("cumulative_confirmed").over(w_day).alias("_pc"),
        F.lag("cumulative_deaths").over(w_day).alias("_pd"),
    )
    last = spread.groupBy(*day_keys).agg(
        F.max_by(F.struct("cumulative_confirmed", "cumulative_deaths"), F.struct(*within)).alias("_last")
    )
    previous = last.select(
        *day_keys, F.lag("_last").over(Window.partitionBy(*SERIES_KEYS).orderBy("date")).alias("_prev")
    )
    joined = ranked.join(previous, day_keys, "left")
    first = F.col("_rn") == 1
    prev_c = F.when(first, F.col("_prev.cumulative_confirmed")).otherwise(F.col("_pc"))
    prev_d = F.when(first, F.col("_prev.cumulative_deaths")).otherwise(F.col("_pd"))
    out = joined.select(
        *rows.columns,
        F.coalesce(F.col("cumulative_confirmed") - prev_c, F.col("cumulative_confirmed")).alias("new_confirmed"),
        F.coalesce(F.col("cumulative_deaths") - prev_d, F.col("cumulative_deaths")).alias("new_deaths"),
    )
    return out.withColumn("is_data_correction", correction_flag(*[F.col(f"new_{m}") for m in flag_on]))


def with_counts(feed: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Cleaned wide rows with the text of their day cells parsed to counts, which take less room in a shuffle."""
    if dict(feed.dtypes)[CELLS] == "array<bigint>":
        return feed
    return feed.select(*LOCATION, F.transform(CELLS, lambda cell: parse_count(cell, tokens)).alias(CELLS))


def merge_blocks(
    confirmed: DataFrame,
    deaths: DataFrame,
    days: Sequence[HeaderDate],
    partitions: int,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    block_days: int = BLOCK_DAYS,
    carry: int = 1,
    marked: DataFrame | None = None,
) -> DataFrame:
    """Both feeds' cleaned wide rows joined on the location, in blocks of days that are partitioned by series.

    Counts are parsed before the one shuffle.  ``_c`` and ``_d`` hold a block's counts, after those of up to ``carry``
    days before it; ``_pc`` and ``_pd`` hold, at the same places, the counts of the series' previous row in date, latitude,
    longitude order.  A location that one feed lacks has no array there, and repeated locations multiply; the counts of
    its rows are dealt out again so that they ascend on each day, which keeps the rows of every day.
    ``_marked`` tells whether ``marked``, with the location columns and ``_block``, has a row of the series and block.
    Rows are partitioned by country, ``_group`` (of its series) and ``_block``.
    """
    starts = F.array(*[F.lit(i) for i in range(0, len(days), block_days)]).cast("array<int>")
    first = F.greatest(F.col("_block") + 1 - carry, F.lit(1))

    def cut(feed: DataFrame, name: str) -> DataFrame:
        blocks = with_counts(feed, tokens).select(*LOCATION, CELLS, F.explode(starts).alias("_block"))
        return blocks.select(*LOCATION, "_block", F.slice(CELLS, first, F.col("_block") + block_days + 1 - first).alias(name))

    sides = cut(confirmed, "_c").unionByName(cut(deaths, "_d"), allowMissingColumns=True).withColumn("_mark", F.lit(False))
    if marked is not None:
        sides = sides.unionByName(marked.select(*LOCATION, "_block", F.lit(True).alias("_mark")), allowMissingColumns=True)
    sides = sides.withColumn("_group", F.pmod(F.xxhash64("province_state"), F.lit(SERIES_GROUPS)))
    merged = sides.repartition(partitions, "country_region", "_group", "_block").groupBy(*LOCATION, "_group", "_block").agg(
        F.collect_list("_c").alias("_cs"), F.collect_list("_d").alias("_ds"), F.bool_or("_mark").alias("_mark")
    )

    once = F.array(F.struct(F.get("_cs", F.lit(0)).alias("_c"), F.get("_ds", F.lit(0)).alias("_d")))
    width = F.greatest(F.size(F.get("_cs", F.lit(0))), F.size(F.get("_ds", F.lit(0))))
    rows_of = lambda name: F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.lit(None).cast("array<bigint>")))

    def on_day(i: Column) -> Column:
        pairs = F.transform(rows_of("_cs"), lambda c: F.transform(rows_of("_ds"), lambda d: F.struct(F.get(c, i).alias("_c"), F.get(d, i).alias("_d"))))
        return F.sort_array(F.flatten(pairs))

    by_day = F.transform(F.sequence(F.lit(0), width - 1), on_day)
    places = F.sequence(F.lit(0), F.greatest(F.size("_cs"), F.lit(1)) * F.greatest(F.size("_ds"), F.lit(1)) - 1)
    dealt = F.transform(F.array(by_day), lambda table: F.transform(places, lambda k: F.struct(
        F.when(F.size("_cs") > 0, F.transform(table, lambda day: F.get(day, k)["_c"])).alias("_c"),
        F.when(F.size("_ds") > 0, F.transform(table, lambda day: F.get(day, k)["_d"])).alias("_d"),
    )))[0]
    repeated = (F.size("_cs") > 1) | (F.size("_ds") > 1)
    rows = merged.select(*LOCATION, "_group", "_block", "_mark", F.posexplode(F.when(repeated, dealt).otherwise(once)).alias("_k", "_row"))
    rows = rows.select(*LOCATION, "_group", "_block", "_mark", "_k", "_row.*")

    block = Window.partitionBy(*SERIES_KEYS, "_group", "_block")
    order = block.orderBy(F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first(), "_k")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = rows.select(
        "*", F.row_number().over(order).alias("_n"), F.bool_or("_mark").over(whole).alias("_marked"),
        *[F.lag(c).over(order).alias(f"_lag{c}") for c in ("_c", "_d")], *[F.last(c).over(whole).alias(f"_last{c}") for c in ("_c", "_d")],
    )
    # The first row of a day follows the last row of the day before.
    day_before = lambda c: F.concat(F.array(F.lit(None).cast("bigint")), F.col(f"_last{c}"))
    previous = [F.when(F.col("_n") == 1, day_before(c)).otherwise(F.col(f"_lag{c}")).alias(f"_p{c[1:]}") for c in ("_c", "_d")]
    return placed.where(F.col("_c").isNotNull() | F.col("_d").isNotNull()).select(*LOCATION, "_group", "_block", "_marked", "_c", "_d", *previous)


def changes_from_wide(
    confirmed: DataFrame,
    deaths: DataFrame,
    days: Sequence[HeaderDate],
    partitions: int,
    flag_on: Sequence[str] = ("confirmed", "deaths"),
    extra: DataFrame | None = None,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Clean-table rows from both feeds' cleaned wide rows, plus long rows already placed in blocks.

    The daily changes do not depend on ``partitions`` or ``block_days``.  They are taken between arrays of counts;
    only a series and block with an ``extra`` row is ordered as long rows.
    """
    blocks = merge_blocks(confirmed, deaths, days, partitions, tokens, block_days, marked=extra)
    carried = F.least(F.col("_block"), F.lit(1))
    date = F.posexplode(F.slice(day_dates(days), F.col("_block") + 1, block_days)).alias("_pos", "date")
    at = lambda name: F.get(name, F.col("_pos") + carried)
    plain = blocks if extra is None else blocks.where(~F.col("_marked"))
    rows = plain.select(*LOCATION, "_block", "_c", "_d", "_pc", "_pd", date).select(
        *LOCATION, "date", at("_c").alias("cumulative_confirmed"), at("_d").alias("cumulative_deaths"), at("_pc").alias("_pc"), at("_pd").alias("_pd")
    )
    change = lambda total, previous: F.coalesce(F.col(total) - F.col(previous), F.col(total))
    changed = rows.select(
        *LOCATION, "date", "cumulative_confirmed", "cumulative_deaths",
        change("cumulative_confirmed", "_pc").alias("new_confirmed"), change("cumulative_deaths", "_pd").alias("new_deaths"),
    )
    changed = changed.withColumn("is_data_correction", correction_flag(*[F.col(f"new_{m}") for m in flag_on]))
    if extra is None:
        return changed
    first = F.col("_block") + 1 - carried
    long = blocks.where("_marked").select(
        *LOCATION, "_block", "_c", "_d", F.posexplode(F.slice(day_dates(days), first, block_days + carried)).alias("_pos", "date")
    ).select(
        *LOCATION, "date", F.get("_c", "_pos").alias("cumulative_confirmed"), F.get("_d", "_pos").alias("cumulative_deaths"),
        "_block", (F.col("_pos") < carried).alias("_carried"),
    )
    mixed = with_daily_changes(long.unionByName(extra.select(*long.columns)), flag_on, (*SERIES_KEYS, "_block"))
    return changed.unionByName(mixed.where(~F.col("_carried")).select(*changed.columns))


def changes_with_history(
    confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame, history: int, block_days: int = 4 * BLOCK_DAYS
) -> DataFrame:
    """Daily changes of each location as arrays, in blocks of days that also hold up to ``history`` days before them.

    Columns: the location, ``_block`` (the index of its first own day), ``new_confirmed``, ``new_deaths`` and
    ``is_data_correction``.  The changes of a location on several rows are added up.  Both feeds must list the same days.
    """
    confirmed, deaths = confirmed.in_date_order(), deaths.in_date_order()
    partitions = exploded_partitions(confirmed.frame, deaths.frame, days=len(confirmed.days))
    blocks = merge_blocks(
        clean_wide(confirmed, aliases), clean_wide(deaths, aliases), confirmed.days, partitions, block_days=block_days, carry=history + 1
    )
    none = F.array_repeat(F.lit(None).cast("bigint"), F.greatest(F.size("_c"), F.size("_d")))
    # Arrays are paired as wholes, so that each is made once and not for every day.
    fall_back = lambda total, previous: F.coalesce(total - previous, total)
    change = lambda c, p: F.zip_with(F.coalesce(c, none), F.coalesce(p, none), fall_back)
    # The first carried day only serves the changes of the next.
    own = lambda changes: F.slice(changes, F.when(F.col("_block") > history, 2).otherwise(1), history + block_days)
    changes = blocks.select(*LOCATION, "_group", "_block", own(change("_c", "_pc")).alias("c"), own(change("_d", "_pd")).alias("d"))
    row = F.struct("c", "d", F.zip_with("c", "d", lambda c, d: correction_flag(c, d)).alias("fallen"))
    rows = changes.groupBy(*LOCATION, "_group", "_block").agg(F.collect_list(row).alias("rows"))
    rest = F.slice("rows", 2, F.size("rows"))

    def together(name: str, both: Callable[[Column, Column], Column]) -> Column:
        first = F.col("rows")[0][name]
        return F.when(F.size("rows") == 1, first).otherwise(F.aggregate(rest, first, lambda sums, row: F.zip_with(sums, row[name], both)))

    add = lambda a, b: F.coalesce(a + b, a, b)
    return rows.select(
        *LOCATION, "_block", together("c", add).alias("new_confirmed"), together("d", add).alias("new_deaths"),
        together("fallen", lambda a, b: a | b).alias("is_data_correction"),
    )


def build_clean_table(
    confirmed: WideFeed,
    deaths: WideFeed,
    aliases: DataFrame,
    flag_on: Sequence[str] = ("confirmed", "deaths"),
    tokens: tuple[str, ...] = MISSING_TOKENS,
    block_days: int = BLOCK_DAYS,
    reconcile: bool = False,
    bridge: bool = False,
    watch: Callable[[WideFeed], WideFeed] = lambda feed: feed,
) -> DataFrame:
    """Two wide feeds in, one long table with daily changes and a flag out.

    ``reconcile`` first joins locations that the feeds place at different coordinates.
    ``bridge`` first gives missing counts the row's last known count.
    ``watch`` may give another view of a feed, such as one that is observed, for the one time its cells are read.
    """
    c, d = (clean_wide(watch(feed).in_date_order(), aliases, tokens) for feed in (confirmed, deaths))
    confirmed, deaths = confirmed.in_date_order(), deaths.in_date_order()
    if bridge:
        c, d = (rows.withColumn(CELLS, bridged_cells(F.col(CELLS), tokens)) for rows in (c, d))
    if reconcile:
        d = reconciled_coordinates(c, d)
    if same_days(confirmed, deaths):
        partitions = exploded_partitions(confirmed.frame, deaths.frame, days=len(confirmed.days))
        return changes_from_wide(c, d, confirmed.days, partitions, flag_on, None, tokens, block_days).select(*CLEAN_COLUMNS)
    long = merge_long(
        explode_days(c, confirmed.days, [(CELLS, "cumulative_confirmed")], LOCATION, tokens),
        explode_days(d, deaths.days, [(CELLS, "cumulative_deaths")], LOCATION, tokens),
    )
    return split_day_changes(long, flag_on).select(*CLEAN_COLUMNS)


def single_feed_changes(
    feed: WideFeed, aliases: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS, block_days: int = BLOCK_DAYS
) -> DataFrame:
    """Daily changes of one feed on its own: cumulative, new and correction."""
    feed = feed.in_date_order()
    partitions = exploded_partitions(feed.frame, days=len(feed.days))
    rows = explode_blocks(clean_wide(feed, aliases, tokens), feed.days, [(CELLS, "cumulative")], partitions, tokens, block_days)
    new = daily_change(F.col("cumulative"), series_window(("cumulative",), (*SERIES_KEYS, "_block")))
    changed = rows.withColumn("new", new).where(~F.col("_carried")).drop("_block", "_carried")
    return changed.withColumn("correction", F.coalesce(F.col("new") < 0, F.lit(False)))
