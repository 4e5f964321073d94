"""Column-level functions: text parsing, defaults, keys, rounding and report aggregates."""

from recenseo.functions.aggregates import ratio_of_sums, weighted_mean
from recenseo.functions.columns import (
    as_code,
    blank_to_null,
    composite_key,
    or_default,
    parse_count,
    parse_decimal,
    round_to,
    safe_ratio,
)

__all__ = [
    "as_code",
    "blank_to_null",
    "composite_key",
    "or_default",
    "parse_count",
    "parse_decimal",
    "ratio_of_sums",
    "round_to",
    "safe_ratio",
    "weighted_mean",
]
