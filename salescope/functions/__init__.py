"""Column expressions: lenient time parsing, strict money, months and percentages."""

from salescope.functions.columns import (
    MONEY_TYPE,
    TIME_TEXT_PATTERN,
    euro_text,
    exact,
    exact_mean,
    half_year_label,
    hour_start,
    lenient_amount,
    month_offset,
    month_start,
    parse_time,
    parse_time_typed,
    pct,
    ratio_round,
    spread,
    strict_amount,
)

__all__ = [
    "MONEY_TYPE",
    "TIME_TEXT_PATTERN",
    "euro_text",
    "exact",
    "exact_mean",
    "half_year_label",
    "hour_start",
    "lenient_amount",
    "month_offset",
    "month_start",
    "parse_time",
    "parse_time_typed",
    "pct",
    "ratio_round",
    "spread",
    "strict_amount",
]
