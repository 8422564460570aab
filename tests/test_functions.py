"""Hand-worked values of the column functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contactflow import functions as fn
from contactflow.operators import usable_phone
from contactflow.rules import DEFAULT_RULES

AS_OF = dt.date(2025, 2, 28)


def column_values(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_completed_age(spark):
    births = [dt.date(2000, 2, 28), dt.date(2000, 2, 29), dt.date(2000, 3, 1),
              dt.date(2024, 12, 31), dt.date(2025, 6, 1), None, dt.date(1900, 1, 1)]
    got = column_values(spark, births, "date", lambda c: fn.completed_age(c, AS_OF))
    assert got == [25, 25, 24, 0, -1, None, 125]


def test_year_boundaries_and_add_years(spark):
    births = [dt.date(2024, 12, 31), dt.date(2000, 2, 29), dt.date(2026, 1, 1), None]
    assert column_values(spark, births, "date", lambda c: fn.year_boundaries(c, AS_OF)) == [1, 25, -1, None]
    moved = column_values(spark, births, "date",
                          lambda c: fn.add_years(c, fn.year_boundaries(c, AS_OF)))
    assert moved == [dt.date(2025, 12, 31), dt.date(2025, 2, 28), dt.date(2025, 1, 1), None]


def test_age_band(spark):
    ages = [0, 18, 19, 34, 35, 55, 56, 75, 76, 130, -1, None]
    got = column_values(spark, ages, "int", fn.age_band)
    assert got == ["0 a 18", "0 a 18", "19 a 34", "19 a 34", "35 a 55", "35 a 55",
                   "56 a 75", "56 a 75", "75+", "75+", "Idade inválida", "Idade inválida"]


def test_tenure_label(spark):
    days = [-5, 0, 1, 2, 30, 31, 60, 61, 360, 361, 690, 691, 360000, None]
    got = column_values(spark, days, "int", fn.tenure_label)
    assert got == ["1 Dia", "1 Dia", "1 Dia", "2 Dias", "30 Dias", "2 Meses", "2 Meses",
                   "3 Meses", "12 Meses", "1 Anos", "1 Anos", "2 Anos", "1.000 Anos", " Meses"]


def test_tenure_units(spark):
    days = [31, 361, -5, 30, None]
    assert column_values(spark, days, "int", fn.tenure_months) == [2, 13, 0, 1, None]
    months = [2, 13, 0, 12, 24, None]
    assert column_values(spark, months, "bigint", fn.tenure_years) == [0, 1, 0, 1, 2, None]


def test_tenure_days(spark):
    starts = [dt.date(2025, 3, 3), AS_OF, dt.date(2024, 2, 28), None]
    assert column_values(spark, starts, "date", lambda c: fn.tenure_days(c, AS_OF)) == [-3, 0, 366, None]


def test_clean_phone(spark):
    phones = ["(51) 98888-7777", "+55 51 9.8888", " - ", "51\t9999", "sem telefone", None]
    got = column_values(spark, phones, "string", fn.clean_phone)
    assert got == ["51988887777", "+55519.8888", "", "51\t9999", "semtelefone", None]


def test_placeholder_filter(spark):
    phones = [None, "", "51", "51999999999", "abc", "1", "00000000", "000000000"]
    got = column_values(spark, phones, "string",
                        lambda c: usable_phone(c, DEFAULT_RULES.phone_blocklist))
    assert got == [False, False, False, False, True, True, True, False]


def test_clean_and_upper_text(spark):
    values = ["\t são\tjoão ", None, "\t \t", "a b ", "  Porto  Alegre"]
    assert column_values(spark, values, "string", fn.clean_upper_text) == [
        "SÃOJOÃO", None, "", "A B", "PORTO  ALEGRE"]
    assert column_values(spark, values, "string", fn.clean_text) == [
        "sãojoão", None, "", "a b", "Porto  Alegre"]


def test_upper_keeps_decomposed_accents(spark):
    composed, decomposed = "s\u00e3o", "sa\u0303o"
    got = column_values(spark, [composed, decomposed], "string", fn.upper_text)
    assert got == ["S\u00c3O", "SA\u0303O"]


def test_effective_price(spark):
    rows = [(14, "39.90", "59.90", None, None), (14, "0", "59.90", None, None),
            (13, None, None, None, "49.90"), (13, None, None, "-1", "49.90"),
            (13, None, None, "0", None), (12, "1", "2", "3", "4"), (None, "1", "2", "3", "4")]
    df = spark.createDataFrame(
        [(i, m, *[Decimal(x) if x is not None else None for x in r]) for i, (m, *r) in enumerate(rows)],
        "i int, m int, db decimal(10,2), fb decimal(10,2), dc decimal(10,2), fc decimal(10,2)")
    got = [r[0] for r in df.orderBy("i").select(
        fn.effective_price("m", "db", "fb", "dc", "fc")).collect()]
    assert got == [Decimal("39.90"), Decimal("59.90"), Decimal("49.90"), Decimal("-1.00"),
                   None, None, None]


def test_default_value(spark):
    got = column_values(spark, [None, "", " Contrato impresso"], "string",
                        lambda c: fn.default_value(c, "Contrato digital"))
    assert got == ["Contrato digital", "", " Contrato impresso"]


def test_parse_and_format_date(spark):
    values = ["2020-03-04 10:00:00", "2020-02-31", "junk", None, "1900-01-01"]
    got = column_values(spark, values, "string", lambda c: fn.format_date(fn.parse_date(c)))
    assert got == ["04/03/2020", None, None, None, "01/01/1900"]


def test_parse_date_with_formats(spark):
    values = ["04/03/2020", "2020-03-04", "31/02/2020"]
    got = column_values(spark, values, "string", lambda c: fn.parse_date(c, ["dd/MM/yyyy"]))
    assert got == [dt.date(2020, 3, 4), None, None]


def test_money_text(spark):
    values = [1234.5, 2.675, 0.125, 0.375, -0.001, 0.0, float("nan"), None]
    got = column_values(spark, values, "double", fn.format_money)
    assert got == ["1234,50", "2,67", "0,12", "0,38", "-0,00", "0,00", "", ""]


def test_parse_number_text(spark):
    values = ["1234.5", "1,5", "1d", " 2 ", "NaN", None, "1e3"]
    got = column_values(spark, values, "string", fn.parse_number_text)
    assert got == [1234.5, None, None, 2.0, None, None, 1000.0]


def test_format_integer(spark):
    got = column_values(spark, [45, 1234, 45300, -1234, 0, None], "int", fn.format_integer)
    assert got == ["45", "1.234", "45.300", "-1.234", "0", None]


def test_concat_label(spark):
    got = column_values(spark, [5, -3, None], "int", lambda c: fn.concat_label(c, " Dias"))
    assert got == ["5 Dias", "-3 Dias", " Dias"]


@pytest.mark.parametrize("count,flag", [(3, "USOU"), (0, "N.USOU"), (None, "N.USOU")])
def test_usage_flag(spark, count, flag):
    assert column_values(spark, [count], "bigint", fn.usage_flag) == [flag]
