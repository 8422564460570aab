"""String functions: phone and address cleaning, labels and Brazilian number text.

Each function maps Columns to a Column built only from Spark's built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions._cols import ColumnLike, to_col

# Characters removed from a phone: space, both parentheses and the hyphen.
PHONE_PUNCTUATION = " ()-"
TAB = "\t"


def clean_phone(phone: ColumnLike) -> Column:
    """Remove every space, '(', ')' and '-' from a phone, and nothing else.

    Tabs, '+', dots, letters and accents stay in place; no country code is
    added. NULL stays NULL and ' - ' becomes ''.
    """
    return F.translate(to_col(phone), PHONE_PUNCTUATION, "")


def clean_text(value: ColumnLike) -> Column:
    """Delete every tab, then trim leading and trailing U+0020 spaces.

    Inner spaces and other white space (such as U+00A0) are kept; a tab between
    two words vanishes without leaving a space.
    """
    return F.btrim(F.translate(to_col(value), TAB, ""), F.lit(" "))


def upper_text(value: ColumnLike) -> Column:
    """Upper-case a value character by character, keeping accents and marks."""
    return F.upper(to_col(value))


def clean_upper_text(value: ColumnLike) -> Column:
    """Clean a district or city (see clean_text) and upper-case it."""
    return upper_text(clean_text(value))


def concat_label(number: ColumnLike, unit: str) -> Column:
    """Join a number and a unit; a NULL number counts as empty, never NULL."""
    return F.concat_ws("", to_col(number).cast("string"), F.lit(unit))


def format_integer(value: ColumnLike) -> Column:
    """Write a whole number with '.' between groups of three digits.

    45 gives '45', 1234 gives '1.234', -1234 gives '-1.234'; NULL stays NULL.
    The value is taken as a whole number, so nothing is rounded.
    """
    grouped = F.format_number(to_col(value).cast("long"), 0)
    return F.translate(grouped, ",", ".")


def format_money(value: ColumnLike) -> Column:
    """Write a number with exactly two decimals, a decimal comma and no grouping.

    The input is taken as a double: the two-decimal rounding of the nearest
    binary double applies, as in Python's '%.2f' (2.675 gives '2,67'). NULL and
    NaN give ''.
    """
    amount = to_col(value).cast("double")
    text = F.call_function("format_number", amount, F.lit("0.00"))
    return (
        F.when(amount.isNull() | F.isnan(amount), F.lit(""))
        .otherwise(F.translate(text, ".", ","))
    )


def format_decimal_money(value: ColumnLike) -> Column:
    """Write a decimal amount with a decimal comma; NULL gives ''.

    Exact for DECIMAL(p, 2) values: the stored digits are printed as they are.
    """
    return F.coalesce(F.translate(to_col(value).cast("string"), ".", ","), F.lit(""))
