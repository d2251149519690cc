"""Column expressions used by the models."""

from larder.functions.columns import (
    cast_date,
    cast_flag,
    cast_money,
    hours_between,
    iso_weekday,
    line_total,
    month_start,
    normalize_text,
    ratio,
    sha256_hex,
    utc_date,
    utc_day_end,
    utc_day_start,
    zero_fill,
)

__all__ = [
    "cast_date",
    "cast_flag",
    "cast_money",
    "hours_between",
    "iso_weekday",
    "line_total",
    "month_start",
    "normalize_text",
    "ratio",
    "sha256_hex",
    "utc_date",
    "utc_day_end",
    "utc_day_start",
    "zero_fill",
]
