"""Wide feeds: one row per reporting location, one text column per day.

A feed keeps every cell as text, exactly as published.  Its first four
columns identify the location; every later column is a day, named by its
date.  The header list is schema metadata, so it is parsed once, on the
driver, while the plan is built: a column that is not a date fails the job
before any data is read.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.parsing import HeaderDate, csv_day_column, parse_header

# Location headers of the CSV files and the columns they become.
CSV_ID_HEADERS = {
    "Province/State": "province_state",
    "Country/Region": "country_region",
    "Lat": "lat",
    "Long": "lon",
}

# Whole fields that mean "no value" in the CSV files.
CSV_MISSING = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


@dataclass(frozen=True)
class WideFeed:
    """A wide feed with its parsed day headers.

    ``frame`` holds the four id columns followed by the day columns, all text.
    ``days`` lists the day columns in file order.
    """

    name: str
    frame: DataFrame
    days: tuple[HeaderDate, ...]

    @property
    def id_columns(self) -> list[str]:
        return self.frame.columns[:4]

    @property
    def day_columns(self) -> list[str]:
        return [d.header for d in self.days]

    def in_date_order(self) -> WideFeed:
        """The same feed with its day columns listed by date."""
        return replace(self, days=tuple(sorted(self.days, key=lambda d: d.date)))


def day_headers(columns: list[str], id_count: int = 4) -> tuple[HeaderDate, ...]:
    """Parse every column after the id columns as a day header, in file order."""
    return tuple(
        HeaderDate(header=c, position=i + 1, date=parse_header(c))
        for i, c in enumerate(columns[id_count:])
    )


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string; feeds already stored as text pass unchanged.

    The projection is one SQL expression list, not one Python call per column:
    feeds have about a thousand columns.
    """
    fields = df.schema.fields
    if all(isinstance(f.dataType, T.StringType) for f in fields):
        return df
    return df.selectExpr(
        *[quote(f.name) if isinstance(f.dataType, T.StringType) else f"CAST({quote(f.name)} AS STRING) AS {quote(f.name)}" for f in fields]
    )


def wide_feed(name: str, df: DataFrame) -> WideFeed:
    """Wrap a text frame as a feed, parsing its day headers (raises on a bad one)."""
    return WideFeed(name=name, frame=as_text(df), days=day_headers(df.columns))


def read_feed(spark: SparkSession, path: str, name: str) -> WideFeed:
    """Read one landed feed stored as Parquet text columns."""
    return wide_feed(name, spark.read.parquet(path))


def feed_from_csv(records: DataFrame, name: str) -> WideFeed:
    """A feed from the text of its CSV records, one per row in column ``record``.

    The record with a field ``Province/State`` is the header.  Location columns are found
    by name, and every other header must be a date.  Fields that read as missing become
    NULL; all other text stays exact.
    """
    mark = next(iter(CSV_ID_HEADERS))
    candidates = records.where(F.col("record").contains(mark)).distinct().collect()
    headers = {r.record: fields for r in candidates if mark in (fields := next(csv.reader([r.record])))}
    if len(headers) != 1:
        raise ValueError(f"{name}: expected one header with {mark!r}, found {len(headers)}")
    header, fields = next(iter(headers.items()))
    missing = [h for h in CSV_ID_HEADERS if h not in fields]
    if missing:
        raise ValueError(f"{name}: location columns missing: {missing}")
    places = {column: fields.index(h) for h, column in CSV_ID_HEADERS.items()}
    places |= {csv_day_column(h): i for i, h in enumerate(fields) if h not in CSV_ID_HEADERS}
    if len(places) != len(fields):
        raise ValueError(f"{name}: a column occurs twice")

    # Only records with quotes or control characters need a CSV parser; all others are cut at their commas.
    data = records.where(F.col("record") != header)
    special = F.lit(False)
    for character in ('"', "\n", "\r", "\0"):
        special = special | F.col("record").contains(character)
    layout = ", ".join(f"f{i} string" for i in range(len(fields)))
    parsed = data.where(special).select(F.from_csv("record", layout, {"quote": '"', "escape": '"'}).alias("fields"))
    parsed = parsed.select(F.expr("array(" + ", ".join(f"fields.f{i}" for i in range(len(fields))) + ")").alias("texts"))
    texts = data.where(~special).select(F.split("record", ",", -1).alias("texts")).unionByName(parsed)
    some_missing = F.arrays_overlap("texts", F.array(*[F.lit(text) for text in CSV_MISSING]))
    cleaned = F.when(~some_missing, F.col("texts")).otherwise(F.transform("texts", lambda t: F.when(~t.isin(*CSV_MISSING), t)))
    return wide_feed(name, texts.select(cleaned.alias("texts")).selectExpr(*[f"get(texts, {i}) AS {quote(column)}" for column, i in places.items()]))


def read_feed_csv(spark: SparkSession, path: str, name: str) -> WideFeed:
    """Read one landed feed published as a CSV file, every column as text."""
    lines = spark.read.text(path).withColumnRenamed("value", "record")
    return feed_from_csv(lines.where(F.col("record") != ""), name)
