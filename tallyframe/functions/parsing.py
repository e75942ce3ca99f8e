"""Parsing of feed text: day headers, count cells and coordinates.

Feeds arrive as text.  Counts are whole numbers, sometimes written in float
form (``"1234.0"``) when the source had a gap in that column; a handful of
tokens mean "missing".  Day headers carry the date in the column name, with a
two-digit year.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell text that means "no value": empty, and the two spellings the source uses.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "NaN")

# Day columns: "d_" then month_day_two-digit-year, without padding (d_3_2_20).
_DAY_COLUMN = re.compile(r"d_([1-9][0-9]?)_([1-9][0-9]?)_([0-9]{2})")

# The same days as CSV files head them (3/2/20).
_CSV_DAY = re.compile(r"([1-9][0-9]?)/([1-9][0-9]?)/([0-9]{2})")

# Two-digit years from 69 to 99 belong to the 1900s, 00 to 68 to the 2000s.
_CENTURY_PIVOT = 69


@dataclass(frozen=True)
class HeaderDate:
    """A day column of a wide feed: its header, 1-based position and date."""

    header: str
    position: int
    date: _dt.date


def parse_header(header: str) -> _dt.date:
    """Return the date named by a day header, or raise ``ValueError``.

    Headers are schema metadata, so they are parsed once on the driver while
    the plan is built; a stray column fails before any data is read.
    """
    match = _DAY_COLUMN.fullmatch(header)
    if not match:
        raise ValueError(f"column {header!r} is not a day header")
    month, day, yy = (int(g) for g in match.groups())
    year = (1900 if yy >= _CENTURY_PIVOT else 2000) + yy
    try:
        return _dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"day header {header!r} is not a valid date") from exc


def csv_day_column(header: str) -> str:
    """Name of the day column for a CSV header such as ``3/2/20``, or raise ``ValueError``."""
    match = _CSV_DAY.fullmatch(header)
    if not match:
        raise ValueError(f"CSV header {header!r} is not a month/day/year date")
    return "d_" + "_".join(match.groups())


def is_missing(cell: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when a text cell is NULL or one of the missing tokens."""
    return cell.isNull() | cell.isin(*tokens)


def parse_count(cell: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Text count to ``bigint``: missing tokens and non-numbers become NULL.

    A trailing ``.0`` is accepted, since a column with any gap is written in
    float form throughout.  ``try_cast`` keeps ANSI mode from raising on junk.
    """
    stripped = _strip_point_zero(cell)
    return F.when(is_missing(cell, tokens), F.lit(None).cast("bigint")).otherwise(
        stripped.try_cast("bigint")
    )


def _strip_point_zero(cell: Column) -> Column:
    return F.when(cell.endswith(".0"), F.left(cell, F.length(cell) - 2)).otherwise(cell)


def parse_coordinate(cell: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Coordinate text to ``double``; missing tokens (including NaN) become NULL."""
    return F.when(is_missing(cell, tokens), F.lit(None).cast("double")).otherwise(
        cell.try_cast("double")
    )


def token_kind(cell: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Classify a day cell: integer, float_whole, missing or other (exact text)."""
    return (
        F.when(is_missing(cell, tokens), F.lit("missing"))
        .when(cell.rlike(r"^-?[0-9]+\z"), F.lit("integer"))
        .when(cell.rlike(r"^-?[0-9]+\.0\z"), F.lit("float_whole"))
        .otherwise(F.lit("other"))
    )
