"""Numeric expressions that represent missing values as null instead of returning NaN or raising an error."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    isnan,
    lit,
    rint,
    try_divide,
    unix_seconds,
    when,
)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return when(~isnan(value), value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0. The result is not clipped."""
    return try_divide(numerator, denominator)


def round_days(days: Column) -> Column:
    """Round to the nearest integer, half to even. Adding zero normalises -0.0 to 0.0."""
    return rint(days) + 0.0


def split_for_exact_sum(value_sql: str, units: Sequence[float]) -> list[str]:
    """Build SQL expressions that split a finite double into a multiple of each unit, plus a remainder.

    ``units`` are descending powers of two. Each part has few significant bits, so summing many causes no rounding
    error. Per-part sums are therefore order-independent, and a value can later be subtracted exactly.
    """
    parts = []
    for unit in units:
        rounding_offset = f"{1.5 * 2**52 * unit!r}D"
        parts.append(f"(({value_sql} + {rounding_offset}) - {rounding_offset})")
        value_sql = f"({value_sql} - {parts[-1]})"
    return [*parts, value_sql]


def mean_of_non_null(*values: Column) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    total = reduce(add, (coalesce(value, lit(0.0)) for value in values))
    return ratio(
        total, reduce(add, (value.isNotNull().cast("int") for value in values))
    )


def interpolate(
    time: Column, before: tuple[Column, Column], after: tuple[Column, Column]
) -> Column:
    """Linearly interpolate at ``time`` between two ``(time, value)`` points. If one is missing, use the other's value.

    Multiplying before dividing keeps results ending in .5 exact, where floating-point error would affect rounding.
    """
    (start, start_value), (end, end_value) = before, after
    interpolated = start_value + ratio(
        (end_value - start_value) * (time - start), end - start
    )
    return coalesce(interpolated, start_value, end_value)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
