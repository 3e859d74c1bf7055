"""Reusable column expressions: trimming, rounding, exact money sums, date keys."""

from salesmart.functions.expressions import (
    MONEY_TYPE,
    checked,
    date_key,
    day_delay,
    growth_pct,
    key_to_date,
    key_to_month,
    key_year,
    money_sum,
    money_units,
    month_start,
    months_between_starts,
    parse_double,
    parse_iso_date,
    parse_long,
    round2,
    share_pct,
    trim_spaces,
    units_to_money,
)

__all__ = [
    "MONEY_TYPE",
    "checked",
    "date_key",
    "day_delay",
    "growth_pct",
    "key_to_date",
    "key_to_month",
    "key_year",
    "money_sum",
    "money_units",
    "month_start",
    "months_between_starts",
    "parse_double",
    "parse_iso_date",
    "parse_long",
    "round2",
    "share_pct",
    "trim_spaces",
    "units_to_money",
]
