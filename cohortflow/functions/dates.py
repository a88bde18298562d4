"""Calendar arithmetic. Event timestamps are timezone-naive, so nothing here depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.rules import WINDOW_MONTHS


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries from ``start`` to ``end``, e.g. 1 from 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def relative_month_number(start: Column | str, date_col: Column | str) -> Column:
    """Return the month number of ``date_col``, counting the month of ``start`` as month 1."""
    return calendar_months_between(start, date_col) + 1


def in_reporting_window(month_number: Column) -> Column:
    """Check whether a month number is within the reporting window."""
    return month_number.between(WINDOW_MONTHS[0], WINDOW_MONTHS[-1])


def window_months(start: Column | str) -> Column:
    """Return an array of the reporting window's month start dates, with ``start`` in month 1."""
    return F.array(
        *(
            F.add_months(month_start(start), month_number - 1)
            for month_number in WINDOW_MONTHS
        )
    )


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders timezone-naive timestamps latest first, for ascending-only sorts."""
    return F.lit(date(1970, 1, 1)).cast("timestamp_ntz") - timestamp
