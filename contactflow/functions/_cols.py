"""Small helpers shared by the column functions."""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[Column, str]
DateLike = Union[Column, str, dt.date, None]


def to_col(value: ColumnLike) -> Column:
    """A Column for a Column or a column name."""
    return value if isinstance(value, Column) else F.col(value)


def as_of_date(as_of: DateLike = None) -> Column:
    """The reference date as a DATE Column.

    None means the session's current date; a date or ISO string becomes a
    literal, so Catalyst folds every expression that depends on it.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    return F.lit(str(as_of)).cast("date")
