"""Readers for the restatement messages and the country alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_UPDATE_COLUMNS = [
    "update_id",
    "published_at",
    "feed",
    "province_state",
    "country_region",
    "latitude",
    "longitude",
    "report_date",
    "cumulative",
]


def read_report_updates(spark: SparkSession, path: str) -> DataFrame:
    """Landed restatements of single location-days, in arrival order."""
    return spark.read.parquet(path).select(*REPORT_UPDATE_COLUMNS)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Lookup of exact country spellings to canonical names."""
    return spark.read.parquet(path).select("alias", "canonical")
