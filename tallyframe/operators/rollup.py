"""Staging view and the country and global daily tables.

The country table groups location rows by (country, day) with partial
aggregation before the shuffle, so a country holding a large share of the rows
is pre-summed on every executor.  The moving average then runs on the small
country-day table.  The global table groups the country table by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.rates import guarded_rate_pct
from tallyframe.schema import COUNTRY_COLUMNS, GLOBAL_COLUMNS, STAGING_COLUMNS

COUNTS = ["cumulative_confirmed", "cumulative_deaths", "new_confirmed", "new_deaths"]


def stage_daily(clean: DataFrame) -> DataFrame:
    """Staging form of the clean table: report_date, counts with NULL as 0."""
    return clean.select(
        F.col("date").cast("date").alias("report_date"),
        "country_region",
        "province_state",
        "latitude",
        "longitude",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        "is_data_correction",
    ).select(*STAGING_COLUMNS)


def trailing_average(value: str, partition: str, order: str, rows: int = 7):
    """Mean of this row and up to ``rows - 1`` previous rows (rows, not days)."""
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.avg(F.col(value)).over(w)


def country_totals(staged: DataFrame) -> DataFrame:
    """Counts summed per country and day, with the any-correction flag."""
    return staged.groupBy("report_date", "country_region").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        F.bool_or("is_data_correction").alias("had_data_correction"),
    )


def with_country_metrics(totals: DataFrame, average_rows: int = 7) -> DataFrame:
    """Fatality rate and moving average of new cases on country-day totals."""
    return totals.select(
        *totals.columns,
        guarded_rate_pct(F.col("cumulative_deaths"), F.col("cumulative_confirmed")).alias(
            "case_fatality_rate_pct"
        ),
        trailing_average("new_confirmed", "country_region", "report_date", average_rows).alias(
            "new_confirmed_7day_avg"
        ),
    ).select(*COUNTRY_COLUMNS)


def country_daily(staged: DataFrame, average_rows: int = 7) -> DataFrame:
    """One row per country and day present in the staging rows."""
    return with_country_metrics(country_totals(staged), average_rows)


def global_daily(country: DataFrame) -> DataFrame:
    """One row per day: country totals summed and the countries reporting.

    The country table has one row per (country, day), so counting its rows per
    day counts distinct countries, all-zero rows included, without a second
    distinct aggregation.
    """
    return (
        country.groupBy("report_date")
        .agg(
            F.sum("cumulative_confirmed").cast("bigint").alias("global_cumulative_confirmed"),
            F.sum("cumulative_deaths").cast("bigint").alias("global_cumulative_deaths"),
            F.sum("new_confirmed").cast("bigint").alias("global_new_confirmed"),
            F.sum("new_deaths").cast("bigint").alias("global_new_deaths"),
            F.count("country_region").cast("bigint").alias("countries_reporting"),
        )
        .select(*GLOBAL_COLUMNS)
        .orderBy("report_date")
    )
