"""Column expressions used by the operators; all run inside Spark's codegen."""

from tallyframe.functions.parsing import (
    MISSING_TOKENS,
    HeaderDate,
    is_missing,
    parse_count,
    parse_coordinate,
    parse_header,
    token_kind,
)
from tallyframe.functions.naming import normalized_name
from tallyframe.functions.rates import guarded_rate_pct, utc_date

__all__ = [
    "MISSING_TOKENS",
    "HeaderDate",
    "guarded_rate_pct",
    "is_missing",
    "normalized_name",
    "parse_count",
    "parse_coordinate",
    "parse_header",
    "token_kind",
    "utc_date",
]
