"""Scalar expressions: time parsing, labels and money formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times must be exactly zero-padded whole-second UTC text.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

# Money suffixes: threshold, divisor and suffix, largest first.
_ISK_STEPS = ((1e9, "B"), (1e6, "M"))
_ISK_STEPS_WITH_T = ((1e12, "T"), (1e9, "B"), (1e6, "M"))


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` to a zone-less UTC timestamp; null for any other form.

    Built from the digits with ``try_make_timestamp_ntz``, so the result does not
    depend on the session time zone and an impossible date gives null, not an error.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` bucket of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def elapsed_days(first: Column, last: Column) -> Column:
    """Whole 24-hour periods between two timestamps, truncated (not calendar days)."""
    return F.timestamp_diff("DAY", first, last)


def isk_label(value: Column, with_trillions: bool = False) -> Column:
    """Money as the reports print it: two decimals and a K, M, B (or T) suffix.

    The value is taken as the nearest double, divided by 1e3, 1e6, 1e9 (or 1e12) and
    printed with exactly two decimals, rounded from the exact binary value, without
    thousands separators: 500 gives 0.50K and 999,999 gives 1000.00K.
    """
    v = value.cast("double")

    def two_decimals(c: Column) -> Column:
        return F.call_function("format_number", c, F.lit("0.00"))

    steps = _ISK_STEPS_WITH_T if with_trillions else _ISK_STEPS
    label = F.concat(two_decimals(v / F.lit(1e3)), F.lit("K"))
    for threshold, suffix in reversed(steps):
        label = F.when(
            v >= F.lit(threshold),
            F.concat(two_decimals(v / F.lit(threshold)), F.lit(suffix)),
        ).otherwise(label)
    return label


def character_list(names: Column) -> Column:
    """Distinct names in code-point order joined by ``", "``."""
    return F.array_join(F.array_sort(F.array_distinct(names)), ", ")


def period_label(first: Column, last: Column) -> Column:
    """``yyyy-MM-dd à yyyy-MM-dd``, or ``N/A`` when either end is missing."""
    return F.coalesce(
        F.concat(F.date_format(first, "yyyy-MM-dd"), F.lit(" à "), F.date_format(last, "yyyy-MM-dd")),
        F.lit("N/A"),
    )


def round_half_up(value: Column, scale: int, precision: int = 20) -> Column:
    """Decimal rounding half away from zero to ``scale`` places, typed DECIMAL(precision, scale)."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def wall_clock(value: dt.datetime | dt.date | None) -> Column:
    """A zone-less timestamp literal of a naive date or date-time.

    Built from its ISO text, so the literal means the same wall-clock time whatever
    the time zone of the Python process or the session.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")
