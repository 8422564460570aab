"""The published text form of the contact list.

Dates are written day-first, money with a decimal comma, and every cell
becomes a non-NULL string. The whole conversion is one projection, so it
fuses with the plan that produces the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions import (
    format_date,
    format_decimal_money,
    format_money,
    parse_date,
    parse_number,
    parse_number_text,
)
from contactflow.rules import DEFAULT_RULES, ContactRules


def _money_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType) and field.dataType.scale == 2:
        return format_decimal_money(c)
    if isinstance(field.dataType, T.StringType):
        return format_money(parse_number_text(c))
    return format_money(parse_number(c))


def format_if_present(df: DataFrame, date_columns: Sequence[str],
                      pattern: str = "dd/MM/yyyy") -> DataFrame:
    """Render the listed date columns that exist in the frame; others are ignored.

    A value that is not a valid date becomes NULL. No column is added.
    """
    present = [c for c in date_columns if c in df.columns]
    return df.withColumns({c: format_date(parse_date(c), pattern) for c in present})


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text: integers as digits, dates as yyyy-MM-dd, NULL kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def blank_nulls(df: DataFrame) -> DataFrame:
    """NULL becomes '' in every column; the columns are made text first."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                       for c in df.columns])


def export_frame(df: DataFrame, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """The published text form: same columns in the same order, all non-NULL strings.

    Date columns become day-first text, money columns two-decimal text with a
    comma, everything else its plain text; NULL becomes ''. Rule columns that
    the frame lacks are skipped.
    """
    dates = set(rules.date_columns)
    money = set(rules.money_columns)
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name in dates:
            text = format_date(parse_date(name), rules.date_pattern)
        elif name in money:
            text = _money_text(field)
        else:
            text = F.col(name).cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(name))
    return df.select(*cols)
