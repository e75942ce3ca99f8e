"""Readers and writers for the package's inputs and outputs."""

from tallyframe.sources.feeds import WideFeed, day_headers, read_feed, read_feed_csv
from tallyframe.sources.tables import read_aliases, read_report_updates

__all__ = [
    "WideFeed",
    "day_headers",
    "read_aliases",
    "read_feed",
    "read_feed_csv",
    "read_report_updates",
]
