"""Date functions: ages, tenure in days, parsing and day-first rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions._cols import ColumnLike, DateLike, as_of_date, to_col


def year_boundaries(start: ColumnLike, end: DateLike = None) -> Column:
    """Calendar-year boundaries crossed from start to end: year(end) - year(start).

    Month and day are ignored, so 2024-12-31 to 2025-02-28 gives 1.
    """
    return F.year(as_of_date(end)) - F.year(to_col(start))


def add_years(day: ColumnLike, years: ColumnLike | int) -> Column:
    """Move a date by whole calendar years (may be negative).

    Month and day are kept, except that 29 February becomes 28 February in a
    common year.
    """
    n = years if isinstance(years, Column) else F.lit(years)
    return F.add_months(to_col(day), n * 12)


def completed_age(birth_date: ColumnLike, as_of: DateLike = None) -> Column:
    """Age in completed years at as_of.

    The year difference, less one when this year's birthday (29 February
    counting as the 28th in a common year) is still ahead. NULL stays NULL.
    """
    birth = to_col(birth_date)
    today = as_of_date(as_of)
    years = year_boundaries(birth, today)
    ahead = F.when(add_years(birth, years) > today, 1).otherwise(0)
    return (years - ahead).cast("int")


def tenure_days(start: ColumnLike, as_of: DateLike = None) -> Column:
    """Calendar days from start to as_of; negative for future starts."""
    return F.datediff(as_of_date(as_of), to_col(start))


def parse_date(value: ColumnLike, formats: Sequence[str] | None = None) -> Column:
    """Convert a date, date-time or text value to a DATE; invalid values give NULL.

    Without formats, ISO text ('2020-03-04', '2020-03-04 10:00:00') and
    date-time values are accepted. With formats, text is tried against each
    pattern in turn. Nothing raises an error.
    """
    v = to_col(value)
    if not formats:
        return v.try_cast("date")
    text = v.cast("string")
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats]).cast("date")


def format_date(value: ColumnLike, pattern: str = "dd/MM/yyyy") -> Column:
    """Render a date day-first with zero padding (2020-03-04 gives '04/03/2020')."""
    return F.date_format(to_col(value), pattern)
