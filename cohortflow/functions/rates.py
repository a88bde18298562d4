"""Flags, percentages and odds ratios. Division by zero returns null.

Here and in the operators, a weight column holds the number of source rows that each row represents.
This lets several reports share one pre-aggregated summary of a large table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def count_rows(weight_col: str | None, condition: Column | None = None) -> Column:
    """Count a group's rows, optionally weighted by ``weight_col`` and filtered by ``condition``."""
    if weight_col is None:
        return F.count("*") if condition is None else F.count_if(condition)
    return total(
        weight_col if condition is None else F.when(condition, F.col(weight_col))
    )


def apply_weight(values: Column | str, weight_col: str | None) -> Column:
    """Multiply ``values`` by the weight column, if one is given."""
    return (
        _to_column(values)
        if weight_col is None
        else _to_column(values) * F.col(weight_col)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``.

    Multiplying before dividing keeps rounding ties exact: 23 of 80 is 28.75, not 28.749999999999996.
    """
    return F.try_divide(_to_column(numerator) * 100.0, _to_column(denominator))


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded half up to one decimal place, as published in the marts."""
    return F.round(percent(numerator, denominator), 1)


def percent_flagged(flag_col: Column | str, weight_col: str | None = None) -> Column:
    """Return the unrounded percentage of a group's rows whose 0/1 flag is set."""
    return percent(F.sum(apply_weight(flag_col, weight_col)), count_rows(weight_col))


def odds_ratio(
    a: Column | str, b: Column | str, c: Column | str, d: Column | str
) -> Column:
    """Compute ``(a * d) / (b * c)`` in floating point, since products of large counts overflow 64-bit integers."""
    return F.try_divide(
        _to_column(a).cast("double") * _to_column(d),
        _to_column(b).cast("double") * _to_column(c),
    )
