"""Column expressions that turn loosely typed store text into typed values.

Store payloads carry money as text ("12.50", "", "abc", "NaN"), quantities as
numbers or quoted digits, and times as ISO text with the shop's UTC offset.
Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or a space, time with optional fraction, then an optional offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
OFFSET_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000


def iso_instant(text: Column) -> Column:
    """ISO date-time text as an instant; text without an offset is UTC.

    Anything that is not date, 'T' or space, time and an optional offset is
    null. The offset is made explicit before the cast so that the result does
    not depend on the session time zone.
    """
    explicit = F.when(text.rlike(OFFSET_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), explicit.try_cast("timestamp"))


def money(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Money text as a decimal, rounded half away from zero.

    Empty text, null, and text that is not a finite decimal ("abc", "NaN",
    "Infinity") give null.
    """
    return text.try_cast(f"decimal({precision},{scale})")


def is_finite_decimal(text: Column) -> Column:
    """True when the text reads as a finite decimal number."""
    return text.try_cast("decimal(38,10)").isNotNull()


def positive_price(text: Column) -> Column:
    """The price as a double when the text is a finite number above zero, else null."""
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact > 0, text.try_cast("double"))


def as_instant(value) -> datetime:
    """A Python instant from an ISO string or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(as_instant(value).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def days_before(as_of, days: int) -> Column:
    """The instant ``days`` whole 24-hour days before ``as_of``, as a literal.

    Computed once on the driver so that filters against it are constant and
    can be pushed down to the Parquet scan.
    """
    return instant_lit(as_instant(as_of) - timedelta(days=days))


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole 24-hour days from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    whole = micros - micros % F.lit(MICROS_PER_DAY)
    return (whole / F.lit(MICROS_PER_DAY)).cast("int")


def in_range(name: str, value: int, low: int, high: int | None = None) -> int:
    """A whole-number parameter, or an error if it lies outside its range."""
    if value != int(value) or value < low or (high is not None and value > high):
        raise ValueError(f"{name} must be a whole number " + (f"from {low} to {high}" if high is not None
                                                              else f"of at least {low}") + f", not {value}")
    return int(value)
