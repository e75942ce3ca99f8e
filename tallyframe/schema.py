"""Column names and published contracts shared across the package."""

from __future__ import annotations

# Location columns of the long tables, in published order.
LOCATION = ["province_state", "country_region", "latitude", "longitude"]

# Id columns every wide feed starts with, in order.
FEED_ID_COLUMNS = ["province_state", "country_region", "lat", "lon"]

# Measures carried by the two feeds.
MEASURES = ["confirmed", "deaths"]

# Province used when a feed row has none.
UNSPECIFIED = "Unspecified"

# Published contract of the clean (raw) table: name and Spark type, in order.
CLEAN_TABLE_CONTRACT = [
    ("province_state", "string"),
    ("country_region", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("date", "date"),
    ("cumulative_confirmed", "bigint"),
    ("cumulative_deaths", "bigint"),
    ("new_confirmed", "bigint"),
    ("new_deaths", "bigint"),
    ("is_data_correction", "boolean"),
]
CLEAN_COLUMNS = [name for name, _ in CLEAN_TABLE_CONTRACT]

STAGING_COLUMNS = [
    "report_date",
    "country_region",
    "province_state",
    "latitude",
    "longitude",
    "cumulative_confirmed",
    "cumulative_deaths",
    "new_confirmed",
    "new_deaths",
    "is_data_correction",
]

COUNTRY_COLUMNS = [
    "report_date",
    "country_region",
    "cumulative_confirmed",
    "cumulative_deaths",
    "new_confirmed",
    "new_deaths",
    "had_data_correction",
    "case_fatality_rate_pct",
    "new_confirmed_7day_avg",
]

GLOBAL_COLUMNS = [
    "report_date",
    "global_cumulative_confirmed",
    "global_cumulative_deaths",
    "global_new_confirmed",
    "global_new_deaths",
    "countries_reporting",
]

# Key of a restated value: feed, location and day.
UPDATE_KEY = ["feed", *LOCATION, "report_date"]
