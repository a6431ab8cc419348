"""Column expressions shared by the operators (all built-in Spark functions)."""

from eventide.functions.money import amount_category, premium_category, revenue_per_unit, high_value_flag
from eventide.functions.parsing import parse_event_time, parse_int64, parse_iso_date
from eventide.functions.time import (
    epoch_days_to_date,
    utc_date,
    utc_hour,
    utc_month,
    utc_text,
    yyyymm,
)

__all__ = [
    "amount_category",
    "premium_category",
    "revenue_per_unit",
    "high_value_flag",
    "parse_event_time",
    "parse_int64",
    "parse_iso_date",
    "epoch_days_to_date",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_text",
    "yyyymm",
]
