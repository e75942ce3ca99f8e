"""Builders of small wide feeds for tests."""

from __future__ import annotations

from tallyframe.sources.feeds import WideFeed, wide_feed


def feed(spark, name: str, headers: list[str], rows: list[tuple]) -> WideFeed:
    """A wide text feed with the four id columns and the given day headers."""
    columns = ["province_state", "country_region", "lat", "lon", *headers]
    schema = ", ".join(f"`{c}` string" for c in columns)
    text_rows = [tuple(None if v is None else str(v) for v in row) for row in rows]
    return wide_feed(name, spark.createDataFrame(text_rows, schema))


def aliases(spark, pairs=(("US", "United States"), ("Korea, South", "South Korea"))):
    return spark.createDataFrame(list(pairs), "alias string, canonical string")
