"""Laws of the column functions, checked on generated values in one Spark job per example."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contactflow import functions as fn

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list(" \t()-+.0123456789aãçÃ ̃Zz")), max_size=12)


def calendar_age(birth: dt.date, today: dt.date) -> int:
    """Completed years, 29 February birthdays counting on 28 February in common years."""
    years = today.year - birth.year
    try:
        birthday = birth.replace(year=today.year)
    except ValueError:
        birthday = dt.date(today.year, 2, 28)
    return years - (1 if birthday > today else 0)


@SETTINGS
@given(st.lists(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)), min_size=1, max_size=40),
       st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31)))
def test_completed_age_is_the_calendar_rule(spark, births, today):
    df = spark.createDataFrame([(b,) for b in births], "b date")
    got = [r[0] for r in df.select(fn.completed_age("b", today)).collect()]
    assert got == [calendar_age(b, today) for b in births]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(fn.clean_phone("v").alias("p"), fn.clean_text("v").alias("t"),
                     fn.clean_upper_text("v").alias("u"))
    twice = once.select(fn.clean_phone("p"), fn.clean_text("t"), fn.clean_upper_text("u"))
    assert once.collect() == twice.collect()


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_upper_text_ignores_input_case(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(fn.clean_upper_text("v"), fn.clean_upper_text(F.lower("v"))).collect()
    assert all(a == b for a, b in rows)


@SETTINGS
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_money_text_matches_python_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(fn.format_money("v")).collect()]
    assert got == [f"{v:.2f}".replace(".", ",") for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40))
def test_format_integer_groups_thousands(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(fn.format_integer("v")).collect()]
    assert got == [f"{v:,}".replace(",", ".") for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=-400, max_value=400000), min_size=1, max_size=40))
def test_tenure_label_agrees_with_its_definition(spark, days):
    def label(d):
        if d < 2:
            return "1 Dia"
        if d <= 30:
            return f"{d} Dias"
        months = -(-d // 30)
        if months > 12:
            return f"{months // 12:,}".replace(",", ".") + " Anos"
        return f"{months} Meses"

    df = spark.createDataFrame([(d,) for d in days], "d int")
    assert [r[0] for r in df.select(fn.tenure_label("d")).collect()] == [label(d) for d in days]
