"""Country names: a normalised form for comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_name(country: Column) -> Column:
    """Trim, collapse inner white space to one space, and lower-case."""
    return F.lower(F.trim(F.regexp_replace(country, r"\s+", " ")))
