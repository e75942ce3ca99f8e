"""Reshaping of wide feeds: location cleaning and one-row-per-day unpivot.

Cleaning runs on the wide rows, once per location, before any explode, so
coordinate parsing and name lookups are not repeated for every day.  The
unpivot is a ``posexplode`` over the day cells with the dates taken from a
literal array built from the parsed headers; on feeds with about a thousand
day columns it is several times faster than ``DataFrame.unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import MISSING_TOKENS, HeaderDate, parse_count, parse_coordinate
from tallyframe.schema import LOCATION, UNSPECIFIED
from tallyframe.sources.feeds import WideFeed, quote

CELLS = "_cells"


def with_canonical_country(
    df: DataFrame, aliases: DataFrame, column: str = "country_region", out: str | None = None
) -> DataFrame:
    """Replace exact alias spellings in ``column`` by their canonical names.

    Matching is case- and space-sensitive; other values pass through.  Each
    alias has one row in ``aliases``.
    """
    out = out or column
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.join(lookup, F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(column))).drop("_alias", "_canonical")


def fill_province(province: Column, fill: str = UNSPECIFIED) -> Column:
    """A missing province becomes the sentinel name."""
    return F.coalesce(province, F.lit(fill))


def day_cells(feed: WideFeed) -> Column:
    """All day cells of a feed row as one array, in header order.

    Built as one SQL expression, so a thousand-column feed costs one call to
    the JVM rather than one per column.
    """
    return F.expr("array(" + ", ".join(quote(c) for c in feed.day_columns) + ")")


def day_dates(days: Sequence[HeaderDate]) -> Column:
    """Array of the dates named by the day headers, in header order.

    A gap-free ascending run (the usual layout) is a ``sequence``; any other
    order is spelled out as a literal array.
    """
    dates = [d.date for d in days]
    if not dates:
        return F.expr("CAST(array() AS ARRAY<DATE>)")
    if all((b - a).days == 1 for a, b in zip(dates, dates[1:])):
        return F.expr(f"sequence(DATE'{dates[0].isoformat()}', DATE'{dates[-1].isoformat()}', INTERVAL 1 DAY)")
    return F.expr("array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in dates) + ")")


def clean_wide(feed: WideFeed, aliases: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Cleaned location columns plus the raw day cells as one array column.

    Output: ``province_state`` (filled), ``country_region`` (canonical),
    ``latitude``, ``longitude`` (parsed), and ``_cells``.
    """
    p, c, lat, lon = feed.id_columns
    df = feed.frame.select(
        fill_province(F.col(p)).alias("province_state"),
        F.col(c).alias("country_region"),
        parse_coordinate(F.col(lat), tokens).alias("latitude"),
        parse_coordinate(F.col(lon), tokens).alias("longitude"),
        day_cells(feed).alias(CELLS),
    )
    return with_canonical_country(df, aliases)


def clean_locations(feed: WideFeed, aliases: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One row per feed row: feed name and the four cleaned location columns."""
    p, c, lat, lon = feed.id_columns
    df = feed.frame.select(
        F.lit(feed.name).alias("feed"),
        fill_province(F.col(p)).alias("province_state"),
        F.col(c).alias("country_region"),
        parse_coordinate(F.col(lat), tokens).alias("latitude"),
        parse_coordinate(F.col(lon), tokens).alias("longitude"),
    )
    return with_canonical_country(df, aliases)


def explode_days(
    df: DataFrame,
    days: Sequence[HeaderDate],
    cells: Sequence[tuple[str, str]],
    keep: Sequence[str],
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Turn array columns of day cells into one row per day.

    ``cells`` pairs an array column with the name of its parsed ``bigint``
    output.  A NULL array (a location one feed lacks) yields NULL counts.
    """
    exploded = df.select(*keep, *[c for c, _ in cells], F.posexplode(day_dates(days)).alias("_pos", "date"))
    return exploded.select(
        *keep,
        "date",
        *[parse_count(F.col(c)[F.col("_pos")], tokens).alias(name) for c, name in cells],
    )


def unpivot_feed(feed: WideFeed, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One row per feed row and day column, with location text left unchanged.

    Columns: feed, province_state, country_region (as published), latitude,
    longitude (parsed), date and cumulative.  Repeated rows and missing cells
    are kept, so the row count is feed rows x day columns.
    """
    p, c, lat, lon = feed.id_columns
    wide = feed.frame.select(
        F.lit(feed.name).alias("feed"),
        F.col(p).alias("province_state"),
        F.col(c).alias("country_region"),
        parse_coordinate(F.col(lat), tokens).alias("latitude"),
        parse_coordinate(F.col(lon), tokens).alias("longitude"),
        day_cells(feed).alias(CELLS),
    )
    return explode_days(wide, feed.days, [(CELLS, "cumulative")], ["feed", *LOCATION], tokens)


def long_values(feed: WideFeed, aliases: DataFrame, value_name: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """A feed cleaned and unpivoted: the four location columns, date and the count."""
    wide = clean_wide(feed, aliases, tokens)
    return explode_days(wide, feed.days, [(CELLS, value_name)], LOCATION, tokens)
