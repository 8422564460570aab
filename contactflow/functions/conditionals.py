"""Conditional functions: age bands, tenure labels, prices, defaults and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions._cols import ColumnLike, to_col
from contactflow.functions.numbers import tenure_months, tenure_years
from contactflow.functions.text import concat_label, format_integer
from contactflow.rules import (
    AGE_BANDS,
    INVALID_AGE_LABEL,
    NOT_USED_LABEL,
    USED_LABEL,
)


def age_band(age: ColumnLike, bands: Sequence = AGE_BANDS,
             invalid_label: str = INVALID_AGE_LABEL) -> Column:
    """Label an age with the first band whose inclusive bounds contain it.

    An age outside every band, negative or NULL gets the invalid label.
    """
    a = to_col(age)
    expr = None
    for low, high, label in bands:
        test = a >= low if high is None else a.between(low, high)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(invalid_label) if expr is not None else F.lit(invalid_label)


def tenure_label(days: ColumnLike) -> Column:
    """Tenure as days, 30-day months or years, with the published coarse rounding.

    Under 2 days gives '1 Dia'; 2 to 30 '<d> Dias'; then m = ceiling(d / 30):
    up to 12 gives '<m> Meses', above that '<floor(m / 12)> Anos', numbers
    written with '.' between thousands. A NULL day count falls through every
    test and gives ' Meses'.
    """
    d = to_col(days)
    months = tenure_months(d)
    return (
        F.when(d < 2, F.lit("1 Dia"))
        .when(d <= 30, concat_label(d, " Dias"))
        .when(months > 12, concat_label(format_integer(tenure_years(months)), " Anos"))
        .otherwise(concat_label(format_integer(months), " Meses"))
    )


def nonzero_or(value: ColumnLike, fallback: ColumnLike) -> Column:
    """The value unless it is NULL or zero, else the fallback."""
    return F.coalesce(F.nullif(to_col(value), F.lit(0)), to_col(fallback))


def effective_price(method: ColumnLike, discounted_booklet: ColumnLike,
                    fee_booklet: ColumnLike, discounted_card: ColumnLike,
                    fee_card: ColumnLike, booklet_method: int = 14,
                    card_method: int = 13) -> Column:
    """Monthly price for the holder's payment method.

    The negotiated price replaces the list fee unless it is NULL or zero; it is
    never subtracted from it. Any other method gives NULL.
    """
    m = to_col(method)
    return (
        F.when(m == booklet_method, nonzero_or(discounted_booklet, fee_booklet))
        .when(m == card_method, nonzero_or(discounted_card, fee_card))
    )


def default_value(value: ColumnLike, default: str) -> Column:
    """The value when it is not NULL, exactly as stored, else the default."""
    return F.coalesce(to_col(value), F.lit(default))


def usage_flag(count: ColumnLike) -> Column:
    """'USOU' when the count is positive, otherwise 'N.USOU' (also for NULL)."""
    return F.when(to_col(count) > 0, F.lit(USED_LABEL)).otherwise(F.lit(NOT_USED_LABEL))
