"""Date arithmetic and calendar helpers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, next_day, trunc, weekday, when

from tillhouse.functions.convert import as_column

# The shop's peak and off-peak months.
ORDER_PEAK_MONTHS = (11, 12, 1)
REGISTRATION_PEAK_MONTHS = (11, 12, 1, 2)
OFF_PEAK_MONTHS = (6, 7, 8)

_SATURDAY = 5


def days_since(day: Column | str, today: date) -> Column:
    """Return the number of calendar days from a date or timestamp to ``today``."""
    return datediff(lit(today), day)


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(day) >= _SATURDAY


def off_weekend(day: Column | str) -> Column:
    """Roll a Saturday or Sunday forward to the next Monday."""
    return when(is_weekend(day), next_day(day, "Mon")).otherwise(as_column(day))


def season(day: Column | str, peak_months: Sequence[int]) -> Column:
    """Classify a date as ``peak``, ``dip`` or ``normal`` based on its month."""
    month = F.month(day)
    return (
        when(month.isin(*peak_months), "peak")
        .when(month.isin(*OFF_PEAK_MONTHS), "dip")
        .otherwise("normal")
    )
