"""Reporting queries over the country and global daily tables.

Each report is a small DataFrame computed on executors.  Per-country "latest
row" reports use ``max_by`` aggregations, which pre-aggregate before the
shuffle, rather than a window over all rows of a country; top-k reports use
``orderBy(...).limit(k)``, which keeps a per-partition top-k.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.schema import COUNTRY_COLUMNS, LOCATION

# Countries preselected for comparison when the first of them is present.
DEFAULT_SELECTION = ("United States", "United Kingdom", "France")


def latest_kpis(global_: DataFrame) -> DataFrame:
    """Headline figures of the latest day; an empty table gives no row."""
    latest = global_.orderBy(F.col("report_date").desc()).limit(1)
    return latest.select(
        "report_date",
        F.format_number(F.col("global_cumulative_confirmed"), 0).alias("confirmed_text"),
        F.format_number(F.col("global_cumulative_deaths"), 0).alias("deaths_text"),
        "countries_reporting",
    )


def global_trend(global_: DataFrame) -> DataFrame:
    """Raw global daily new cases in date order, for the trend chart."""
    return global_.select("report_date", "global_new_confirmed").orderBy("report_date")


def country_list(country: DataFrame) -> DataFrame:
    """Distinct countries, sorted by code point."""
    return country.select("country_region").distinct().orderBy("country_region")


def default_selection(country: DataFrame, preferred: Sequence[str] = DEFAULT_SELECTION) -> list[str]:
    """The preferred names when the first is present, else the first three countries.

    Only existence of one name and at most three sorted names are read back.
    """
    present = country.where(F.col("country_region") == preferred[0]).limit(1).count() > 0
    if present:
        return list(preferred)
    return [r[0] for r in country_list(country).limit(len(preferred)).collect()]


def default_countries(country: DataFrame, preferred: Sequence[str] = DEFAULT_SELECTION) -> DataFrame:
    """Default selection with positions 1 to 3."""
    names = default_selection(country, preferred)
    spark = country.sparkSession
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, country_region string"
    )


def compare_countries(country: DataFrame, selected: Sequence[str]) -> DataFrame:
    """Moving average of new cases over time for the selected countries."""
    if not selected:
        return country.where(F.lit(False)).select("report_date", "country_region", "new_confirmed_7day_avg")
    return country.where(F.col("country_region").isin(list(selected))).select(
        "report_date", "country_region", "new_confirmed_7day_avg"
    )


def latest_rows(country: DataFrame, key: str = "country_region", order: str = "report_date") -> DataFrame:
    """Each key's own row with the greatest ``order`` value, all columns kept."""
    others = [c for c in country.columns if c != key]
    latest = country.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return latest.select(key, "_row.*").select(*country.columns)


def latest_country_rows(country: DataFrame) -> DataFrame:
    """Each country's most recent row of the country table."""
    return latest_rows(country).select(*COUNTRY_COLUMNS)


def latest_rate(country: DataFrame, selected: Sequence[str]) -> DataFrame:
    """Fatality rate of each selected country on its own last day."""
    chosen = country.where(F.col("country_region").isin(list(selected)) if selected else F.lit(False))
    latest = chosen.select("country_region", "report_date", "case_fatality_rate_pct")
    return latest_rows(latest)


def first_corrections(country: DataFrame, n: int = 20) -> DataFrame:
    """The n earliest flagged country-days by day then country, ranked 1..n."""
    top = (
        country.where(F.col("had_data_correction"))
        .select("report_date", "country_region")
        .orderBy("report_date", "country_region")
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy("report_date", "country_region"))
    return top.select(rank.alias("rank"), "report_date", "country_region")


def count_flagged_countries(country: DataFrame) -> DataFrame:
    """One row: the number of countries with at least one flagged day."""
    return country.where(F.col("had_data_correction")).agg(
        F.count_distinct("country_region").cast("bigint").alias("countries")
    )


def correction_summary(country: DataFrame, n: int = 20) -> DataFrame:
    """First corrections beside the count of affected countries (one number).

    Reads ``country`` twice, so pass a stored table.
    """
    flagged = count_flagged_countries(country).collect()[0]["countries"]
    return first_corrections(country, n).withColumn("countries_flagged", F.lit(flagged).cast("bigint"))


def weekly_country_summary(country: DataFrame) -> DataFrame:
    """Per country and Monday-started week: sums, end-of-week totals, flag."""
    weekly = country.withColumn("week_start", F.date_trunc("week", F.col("report_date")).cast("date"))
    return weekly.groupBy("country_region", "week_start").agg(
        F.sum("new_confirmed").cast("bigint").alias("new_confirmed"),
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        F.max_by("cumulative_confirmed", "report_date").alias("cumulative_confirmed"),
        F.max_by("cumulative_deaths", "report_date").alias("cumulative_deaths"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.bool_or("had_data_correction").alias("had_data_correction"),
    )


def monthly_global_summary(global_: DataFrame) -> DataFrame:
    """Per calendar month: global sums, month-end totals, most countries reporting."""
    monthly = global_.withColumn("month_start", F.trunc(F.col("report_date"), "month"))
    return monthly.groupBy("month_start").agg(
        F.sum("global_new_confirmed").cast("bigint").alias("new_confirmed"),
        F.sum("global_new_deaths").cast("bigint").alias("new_deaths"),
        F.max_by("global_cumulative_confirmed", "report_date").alias("cumulative_confirmed"),
        F.max_by("global_cumulative_deaths", "report_date").alias("cumulative_deaths"),
        F.max("countries_reporting").cast("bigint").alias("max_countries_reporting"),
    )


def country_peak_day(country: DataFrame) -> DataFrame:
    """Day of each country's largest moving average (earliest on ties)."""
    earliest_first = F.struct(
        F.col("new_confirmed_7day_avg"), F.date_diff(F.lit("9999-12-31").cast("date"), F.col("report_date"))
    )
    return country.groupBy("country_region").agg(
        F.max_by("report_date", earliest_first).alias("peak_date"),
        F.max("new_confirmed_7day_avg").alias("peak_avg"),
    )


def top_countries_daily(country: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the k countries with most new cases (ties by name)."""
    w = Window.partitionBy("report_date").orderBy(F.col("new_confirmed").desc(), F.col("country_region").asc())
    ranked = country.select("report_date", "country_region", "new_confirmed", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "report_date", F.col("rank").cast("int").alias("rank"), "country_region", "new_confirmed"
    )


def province_share_latest(staged: DataFrame) -> DataFrame:
    """Province shares of the country's running total on the country's last day.

    The staging rows are read once: they are summed per province and day, each province
    keeps its last day, and those few rows are compared within their country.
    """
    per_day = staged.groupBy("country_region", "province_state", "report_date").agg(
        F.sum("cumulative_confirmed").cast("bigint").alias("confirmed")
    )
    last = per_day.groupBy("country_region", "province_state").agg(
        F.max(F.struct("report_date", "confirmed")).alias("_last")
    ).select("country_region", "province_state", "_last.*")
    country = Window.partitionBy("country_region")
    on_last = last.withColumn("_day", F.max("report_date").over(country)).where(F.col("report_date") == F.col("_day"))
    joined = on_last.withColumn("_total", F.sum("confirmed").over(country))
    return joined.select(
        "country_region",
        "province_state",
        "report_date",
        "confirmed",
        F.when(F.col("_total") != 0, F.col("confirmed") / F.col("_total")).alias("share"),
    )


def correction_rate_by_country(country: DataFrame) -> DataFrame:
    """Days, flagged days and their share per country."""
    return country.groupBy("country_region").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_if("had_data_correction").cast("bigint").alias("flagged_days"),
    ).withColumn("flagged_share", F.col("flagged_days") / F.col("days"))


def series_reconciliation(clean: DataFrame) -> DataFrame:
    """Do a series' daily changes add up to its last running total?"""
    order = F.struct(
        "date", "latitude", "longitude", "cumulative_confirmed", "cumulative_deaths"
    )
    agg = clean.groupBy("country_region", "province_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("cumulative_confirmed").isNull() | F.col("cumulative_deaths").isNull())
        .cast("bigint")
        .alias("null_counts"),
        F.sum("new_confirmed").cast("bigint").alias("sum_new_confirmed"),
        F.sum("new_deaths").cast("bigint").alias("sum_new_deaths"),
        F.max_by(F.struct("cumulative_confirmed", "cumulative_deaths"), order).alias("_last"),
    )
    reconciled = F.coalesce(
        (F.col("sum_new_confirmed") == F.col("_last.cumulative_confirmed"))
        & (F.col("sum_new_deaths") == F.col("_last.cumulative_deaths")),
        F.lit(False),
    )
    return agg.select(
        "country_region",
        "province_state",
        "rows",
        "null_counts",
        "sum_new_confirmed",
        "sum_new_deaths",
        F.col("_last.cumulative_confirmed").alias("last_confirmed"),
        F.col("_last.cumulative_deaths").alias("last_deaths"),
        reconciled.alias("reconciled"),
    )


def global_consistency_check(clean: DataFrame, global_: DataFrame) -> DataFrame:
    """Per date: location sums against the global table's totals."""
    location = clean.groupBy("date").agg(
        F.sum(F.coalesce(F.col("cumulative_confirmed"), F.lit(0))).cast("bigint").alias("location_confirmed"),
        F.sum(F.coalesce(F.col("cumulative_deaths"), F.lit(0))).cast("bigint").alias("location_deaths"),
    )
    g = global_.select(
        F.col("report_date").alias("date"),
        F.col("global_cumulative_confirmed").alias("global_confirmed"),
        F.col("global_cumulative_deaths").alias("global_deaths"),
    )
    joined = location.join(g, "date", "left")
    consistent = F.coalesce(
        (F.col("location_confirmed") == F.col("global_confirmed"))
        & (F.col("location_deaths") == F.col("global_deaths")),
        F.lit(False),
    )
    return joined.select(
        "date", "location_confirmed", "location_deaths", "global_confirmed", "global_deaths", consistent.alias("consistent")
    )


def date_gaps(days: DataFrame) -> DataFrame:
    """Countries with days missing between their first and last ``report_date``.

    ``days`` has one or more rows for each country and day that is reported.
    """
    spans = days.select("country_region", "report_date").distinct().groupBy("country_region").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"), F.count("report_date").alias("_days")
    )
    missing = F.date_diff("last_date", "first_date") + 1 - F.col("_days")
    return spans.select("country_region", "first_date", "last_date", missing.cast("int").alias("missing_days")).where("missing_days > 0")


def case_death_lag(country: DataFrame, max_lag: int = 28) -> DataFrame:
    """Correlation of new cases with the new deaths of 0 to ``max_lag`` days later, per country.

    Deaths are looked up by calendar day in the country's own rows, so gaps give no pair.
    """
    day = F.date_diff("report_date", F.lit("1970-01-01").cast("date"))
    dated = country.select("country_region", "new_confirmed", "new_deaths", day.alias("_day"))
    by_day = Window.partitionBy("country_region").orderBy("_day")
    later = [
        F.struct(F.lit(lag).alias("lag"), F.max("new_deaths").over(by_day.rangeBetween(lag, lag)).alias("deaths"))
        for lag in range(max_lag + 1)
    ]
    pairs = dated.select("country_region", "new_confirmed", F.array(*later).alias("later")).select(
        "country_region", F.col("new_confirmed").alias("cases"), F.inline("later")
    )
    paired = F.col("deaths").isNotNull()
    cases = F.when(paired, F.col("cases"))
    varies = (F.min(cases) < F.max(cases)) & (F.min("deaths") < F.max("deaths"))
    return pairs.groupBy("country_region", "lag").agg(
        F.count("deaths").alias("pairs"),
        F.when(varies, F.covar_pop(cases, "deaths") / F.stddev_pop(cases) / F.stddev_pop("deaths")).alias("correlation"),
    )


def reproduction_number(country: DataFrame) -> DataFrame:
    """New cases of seven days against those of the seven days that end four days before, a generation of infections earlier.

    Days are calendar days: a country without a row on one of the eleven days involved has no figures.
    """
    day = F.date_diff(F.col("report_date"), F.lit("1970-01-01").cast("date"))
    days = lambda first, last: Window.partitionBy("country_region").orderBy(day).rangeBetween(first, last)
    complete = F.count("*").over(days(-10, 0)) == 11
    sums = country.select(
        "country_region", "report_date",
        F.when(complete, F.sum("new_confirmed").over(days(-6, 0))).alias("recent_cases"),
        F.when(complete, F.sum("new_confirmed").over(days(-10, -4))).alias("earlier_cases"),
    )
    ratio = F.when(F.col("earlier_cases") > 0, F.col("recent_cases") / F.col("earlier_cases"))
    return sums.withColumn("reproduction_number", ratio)


def total_changes(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """What moved each country's total between two publications.

    Both tables have the location columns.  ``before`` holds the old publication's totals on its last day, ``then`` the new
    one's on that same day, and ``after`` the new one's on its own last day.
    """
    rows = old_totals.unionByName(new_totals, allowMissingColumns=True)
    locations = rows.groupBy(*LOCATION).agg(*[F.max(n).alias(n) for n in ("before", "then", "after")])
    total = lambda value, when=F.lit(True): F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")
    old, new = F.col("before").isNotNull(), F.col("then").isNotNull()
    return locations.groupBy("country_region").agg(
        total(F.col("before")).alias("total_before"),
        total(-F.col("before"), ~new).alias("dropped"),
        total(F.col("then"), ~old).alias("added"),
        total(F.col("then") - F.col("before"), old & new).alias("restated"),
        total(F.col("after") - F.col("then")).alias("reported"),
        total(F.col("after")).alias("total_after"),
    )


EARTH_RADIUS_KM = 6371.0


def nearby_cases(recent: DataFrame, radius_km: float = 250.0) -> DataFrame:
    """Other locations within a radius of each location, and their recent cases.

    ``recent`` has the location columns and ``recent_cases``.  Places are points in space, sorted into cubes as wide as the
    radius, so only neighbouring cubes are compared, also across the poles and the 180th meridian.  Locations
    with equal coordinates are added up first.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    located = recent.where(valid)
    points = located.groupBy("latitude", "longitude").agg(F.count("*").alias("locations"), F.sum("recent_cases").alias("cases"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = points.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    # Straight-line distance through a sphere of radius 1, slightly widened for rounding.
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-12
    cube = [F.floor(F.col(axis) / chord) for axis in "xyz"]
    around = F.explode(F.array(*[F.struct(*[(c + step).alias(n) for c, step, n in zip(cube, steps, "ijk")]) for steps in itertools.product((-1, 0, 1), repeat=3)]))
    one = points.select("latitude", "longitude", "x", "y", "z", around.alias("cube"))
    two = points.select(F.struct(*[c.alias(n) for c, n in zip(cube, "ijk")]).alias("cube"), "locations", "cases", *[F.col(a).alias(f"{a}2") for a in "xyz"])
    squares = [F.pow(F.col(axis) - F.col(f"{axis}2"), 2) for axis in "xyz"]
    near = one.join(two, "cube").where(squares[0] + squares[1] + squares[2] <= chord**2)
    sums = near.groupBy("latitude", "longitude").agg(F.sum("locations").alias("locations"), F.sum("cases").alias("cases"))
    return located.join(sums, ["latitude", "longitude"]).select(
        *LOCATION, "recent_cases", (F.col("locations") - 1).alias("nearby_locations"), (F.col("cases") - F.col("recent_cases")).alias("nearby_cases")
    )
