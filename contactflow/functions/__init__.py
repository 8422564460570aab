"""Column functions of the contact list, built from Spark's built-in expressions."""

from contactflow.functions._cols import as_of_date, to_col
from contactflow.functions.conditionals import (
    age_band,
    default_value,
    effective_price,
    nonzero_or,
    tenure_label,
    usage_flag,
)
from contactflow.functions.dates import (
    add_years,
    completed_age,
    format_date,
    parse_date,
    tenure_days,
    year_boundaries,
)
from contactflow.functions.numbers import (
    parse_number,
    parse_number_text,
    tenure_months,
    tenure_years,
)
from contactflow.functions.text import (
    clean_phone,
    clean_text,
    clean_upper_text,
    concat_label,
    format_decimal_money,
    format_integer,
    format_money,
    upper_text,
)

__all__ = [
    "add_years", "age_band", "as_of_date", "clean_phone", "clean_text",
    "clean_upper_text", "completed_age", "concat_label", "default_value",
    "effective_price", "format_date", "format_decimal_money", "format_integer",
    "format_money", "nonzero_or", "parse_date", "parse_number",
    "parse_number_text", "tenure_days", "tenure_label", "tenure_months",
    "tenure_years", "to_col", "upper_text", "usage_flag", "year_boundaries",
]
