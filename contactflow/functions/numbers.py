"""Math functions: tenure units and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions._cols import ColumnLike, to_col

DAYS_PER_MONTH = 30
MONTHS_PER_YEAR = 12

# Plain decimal or scientific notation; rejects forms such as '1d' or '1,5'
# that a bare cast would accept or misread.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def tenure_months(days: ColumnLike) -> Column:
    """30-day months, rounded up: ceiling(days / 30). 31 gives 2, -5 gives 0.

    The division is done on DECIMAL values, so it is exact.
    """
    d = to_col(days).cast("decimal(20,0)")
    return F.ceil(d / F.lit(DAYS_PER_MONTH)).cast("long")


def tenure_years(months: ColumnLike) -> Column:
    """Whole years of 12 months, rounded down: floor(months / 12)."""
    m = to_col(months).cast("decimal(20,0)")
    return F.floor(m / F.lit(MONTHS_PER_YEAR)).cast("long")


def parse_number(value: ColumnLike) -> Column:
    """Convert a numeric value to DOUBLE; NULL and NaN give NULL, never an error."""
    x = to_col(value).try_cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def parse_number_text(value: ColumnLike) -> Column:
    """Convert text to DOUBLE when it is a plain number; anything else gives NULL."""
    text = to_col(value).cast("string")
    return F.when(text.rlike(NUMERIC_TEXT), parse_number(text))
