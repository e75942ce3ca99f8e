"""Profiles of the landed feeds: headers, cell tokens, names and locations.

These checks look at the feeds before (or beside) a load, to find what would
split, multiply or drop rows in the clean table: alias collisions, spellings
that differ only in case or spacing, duplicate location keys, locations one
feed lacks, and locations whose latest days are still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.naming import normalized_name
from tallyframe.functions.parsing import MISSING_TOKENS, is_missing, parse_coordinate, token_kind
from tallyframe.operators.reshape import clean_locations, day_cells, fill_province, with_canonical_country
from tallyframe.schema import FEED_ID_COLUMNS, LOCATION
from tallyframe.sources.feeds import WideFeed, quote

TOKEN_KINDS = ("integer", "float_whole", "missing", "other")


def header_dates(spark: SparkSession, feed: WideFeed) -> DataFrame:
    """One row per day column: header, 1-based position and date.

    The headers were parsed while the feed was opened, so a column that is
    not a date has already failed the job.
    """
    rows = [(d.header, d.position, d.date) for d in feed.days]
    return spark.createDataFrame(rows, "header string, position int, date date")


def _header_summary(feed: WideFeed, other: WideFeed) -> tuple:
    dates = [d.date for d in feed.days]
    first = min(dates) if dates else None
    last = max(dates) if dates else None
    missing = None
    if dates:
        span = (last - first).days + 1
        missing = span - len(set(dates))
    ascending = all(a < b for a, b in zip(dates, dates[1:]))
    return (
        feed.name,
        list(feed.frame.columns[:4]) == FEED_ID_COLUMNS,
        len(dates),
        first,
        last,
        missing,
        ascending,
        feed.day_columns == other.day_columns,
    )


def validate_headers(spark: SparkSession, confirmed: WideFeed, deaths: WideFeed) -> DataFrame:
    """Per feed: id columns, day count, first and last day, gaps, order, agreement."""
    rows = [_header_summary(confirmed, deaths), _header_summary(deaths, confirmed)]
    return spark.createDataFrame(
        rows,
        "feed string, id_columns_ok boolean, day_columns int, first_day date, last_day date, "
        "missing_days int, ascending boolean, matches_other boolean",
    )


def token_profile(feed: WideFeed, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Cells of each token kind in one feed, without exploding to long rows.

    Each row's cells are classified in place with a higher-order function and
    counted per kind, then summed per feed; kinds that never occur give no row.
    """
    kinds = F.transform(day_cells(feed), lambda x: token_kind(x, tokens))
    def of_kind(name: str):
        return lambda k: k == F.lit(name)

    per_row = feed.frame.select(*[F.size(F.filter(kinds, of_kind(name))).alias(name) for name in TOKEN_KINDS])
    sums = per_row.agg(*[F.sum(name).cast("bigint").alias(name) for name in TOKEN_KINDS])
    entries = F.array(*[F.struct(F.lit(n).alias("kind"), F.col(n).alias("cells")) for n in TOKEN_KINDS])
    return (
        sums.select(F.inline(entries))
        .where(F.col("cells") > 0)
        .select(F.lit(feed.name).alias("feed"), "kind", "cells")
    )


def distinct_countries(*feeds: WideFeed) -> DataFrame:
    """Distinct non-NULL country spellings across feeds, as column ``raw``."""
    frames = [f.frame.select(F.col(f.id_columns[1]).alias("raw")) for f in feeds]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.where(F.col("raw").isNotNull()).distinct()


def canonical_names(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map distinct spellings to canonical names with an exact-match lookup."""
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = raw.join(lookup, F.col("raw") == F.col("_alias"), "left")
    return joined.select(
        "raw",
        F.coalesce(F.col("_canonical"), F.col("raw")).alias("country_region"),
        F.col("_alias").isNotNull().alias("is_alias"),
    )


def alias_collisions(names: DataFrame) -> DataFrame:
    """Canonical names reached from two or more spellings."""
    grouped = names.groupBy("country_region").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.array_sort(F.collect_list("raw")).alias("raw_values"),
    )
    return grouped.where(F.col("spellings") >= 2)


def name_variants(raw: DataFrame) -> DataFrame:
    """Spellings that collapse to one form after trimming, spacing and case."""
    grouped = raw.groupBy(normalized_name(F.col("raw")).alias("normalized")).agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.array_sort(F.collect_list("raw")).alias("raw_values"),
    )
    return grouped.where(F.col("variants") >= 2)


def location_coverage(confirmed: WideFeed, deaths: WideFeed, aliases: DataFrame) -> DataFrame:
    """Per distinct cleaned location: rows in each feed and where it appears."""
    both = clean_locations(confirmed, aliases).unionByName(clean_locations(deaths, aliases))
    counts = both.groupBy(*LOCATION).agg(
        F.count_if(F.col("feed") == confirmed.name).cast("bigint").alias("confirmed_rows"),
        F.count_if(F.col("feed") == deaths.name).cast("bigint").alias("deaths_rows"),
    )
    status = (
        F.when((F.col("confirmed_rows") > 0) & (F.col("deaths_rows") > 0), "both")
        .when(F.col("confirmed_rows") > 0, "confirmed_only")
        .otherwise("deaths_only")
    )
    return counts.withColumn("status", status)


def duplicate_locations(feed: WideFeed, aliases: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Cleaned locations held by more than one row of a feed.

    ``identical`` compares SHA-256 digests of the rows' full text, so the many day
    columns stay where they are read.
    """
    p, c, lat, lon = feed.id_columns
    raw = F.expr("struct(" + ", ".join(quote(name) for name in feed.frame.columns) + ")")
    cleaned = with_canonical_country(
        feed.frame.select(
            F.sha2(F.to_json(raw), 256).alias("_raw"),
            fill_province(F.col(p)).alias("province_state"),
            F.col(c).alias("country_region"),
            parse_coordinate(F.col(lat), tokens).alias("latitude"),
            parse_coordinate(F.col(lon), tokens).alias("longitude"),
        ),
        aliases,
    )
    grouped = cleaned.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("_raw").alias("_lo"),
        F.max("_raw").alias("_hi"),
    )
    return grouped.where(F.col("rows") > 1).select(
        F.lit(feed.name).alias("feed"),
        *LOCATION,
        "rows",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def late_reporting(feed: WideFeed, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Feed rows whose last day is missing, with the length of the missing run."""
    missing = F.reverse(F.transform(day_cells(feed), lambda x: is_missing(x, tokens)))
    first_present = F.array_position(missing, F.lit(False))
    trailing = F.when(first_present == 0, F.size(missing)).otherwise(first_present - 1)
    p, c, lat, lon = feed.id_columns
    return (
        feed.frame.select(
            F.lit(feed.name).alias("feed"),
            F.col(p).alias("province_state"),
            F.col(c).alias("country_region"),
            F.col(lat).alias("lat_text"),
            F.col(lon).alias("long_text"),
            trailing.cast("int").alias("trailing_missing_days"),
        )
        .where(F.col("trailing_missing_days") > 0)
    )
