"""Numeric helpers: exact rounded rates and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def guarded_rate_pct(numerator: Column, denominator: Column, scale: int = 3) -> Column:
    """100 x numerator / denominator, rounded half-up, NULL unless denominator > 0.

    The literal ``100.0`` is a decimal, so the division is exact decimal
    arithmetic and ``round`` rounds half-up before the result becomes a double.
    """
    ratio = F.expr("100.0") * numerator / denominator
    return F.when(denominator > 0, F.round(ratio, scale).cast("double"))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
