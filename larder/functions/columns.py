"""Column expressions shared by the models. All run inside the JVM.

Time helpers work on epoch microseconds, so their results do not depend on
the session time zone: a UTC date is the UTC date whatever the cluster's
default zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.sources.schemas import LINE_MONEY, MONEY

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_money(c: str | Column) -> Column:
    """Exact money with two decimal places."""
    return col_of(c).cast(MONEY)


def cast_date(c: str | Column) -> Column:
    """A date; a malformed value fails the cast under ANSI mode."""
    return col_of(c).cast("date")


def cast_flag(c: str | Column) -> Column:
    """A boolean flag; also accepts the words on and off."""
    text = F.lower(F.trim(col_of(c).cast("string")))
    return F.when(text == "on", F.lit(True)).when(text == "off", F.lit(False)).otherwise(col_of(c).cast("boolean"))


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times the price charged, exact; NULL when either is NULL."""
    return (col_of(quantity) * col_of(unit_price)).cast(LINE_MONEY)


def zero_fill(c: str | Column, zero: Column | int = 0) -> Column:
    """Replace a missing measure with zero."""
    return F.coalesce(col_of(c), zero if isinstance(zero, Column) else F.lit(zero))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(c), "month")


# Leading or trailing white space of any kind (Unicode-aware).
SURROUNDING_WHITE_SPACE = r"(?U)^\s+|\s+$"


def trim_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col_of(c), SURROUNDING_WHITE_SPACE, "")


def normalize_text(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case, for matching."""
    return F.lower(trim_white_space(c))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(d: str | Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(col_of(d)).cast("long") * F.lit(MICROS_PER_DAY))


def utc_day_end(d: str | Column) -> Column:
    """The last microsecond of a date in UTC (23:59:59.999999)."""
    return F.timestamp_micros((F.unix_date(col_of(d)).cast("long") + 1) * F.lit(MICROS_PER_DAY) - 1)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours between two timestamps, as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))).cast("double") / F.lit(
        float(MICROS_PER_HOUR)
    )


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    den = col_of(denominator).cast("double")
    return F.when(den != 0, col_of(numerator).cast("double") / den)


def sha256_hex(salt: str, c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of salt followed by the value; NULL stays NULL."""
    value = col_of(c)
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt), value), 256))


def iso_weekday(d: str | Column) -> Column:
    """Day of the week from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(col_of(d)) + 1
