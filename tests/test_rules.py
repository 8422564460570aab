"""Custom rules and the reference date change the list as declared."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from contactflow.plans import contacts
from contactflow.rules import DEFAULT_RULES, ContactRules
from tables import dependent, holder, interaction, make_tables


def keys(df):
    return {(r.TIPO, r.ID) for r in df.collect()}


def test_min_age_and_plan_rules(spark):
    t = make_tables(spark, holders=[holder(1, age=19), holder(2, age=25, plan=10)])
    strict = dataclasses.replace(DEFAULT_RULES, min_holder_age=21, excluded_plans=())
    assert keys(contacts.contact_list(t)) == {("TITULAR", 1)}
    assert keys(contacts.contact_list(t, strict)) == {("TITULAR", 2)}


def test_custom_blocklist_and_subjects(spark):
    t = make_tables(spark, holders=[holder(1, phone="(51) 91234-5678"), holder(2)],
                    interactions=[interaction(1, 2, 3)])
    rules = ContactRules(phone_blocklist=("51912345678",), usage_subjects=(3,))
    rows = {r.ID: r.USO for r in contacts.contact_list(t, rules).collect()}
    assert rows == {2: "USOU"}


def test_as_of_moves_ages_and_tenure(spark):
    t = make_tables(spark, holders=[holder(1, plan_start=dt.date(2025, 1, 1))],
                    dependents=[dependent(10, 1, birth=dt.date(2020, 3, 1))])
    early = {r.TIPO: r for r in contacts.contact_list(t, as_of=dt.date(2025, 2, 28)).collect()}
    late = {r.TIPO: r for r in contacts.contact_list(t, as_of=dt.date(2026, 3, 1)).collect()}
    assert early["DEPENDENTE"].IDADE == 4 and late["DEPENDENTE"].IDADE == 6
    assert early["TITULAR"].TEMPO_DE_CASA == "2 Meses" and late["TITULAR"].TEMPO_DE_CASA == "1 Anos"


def test_current_date_option(spark):
    t = make_tables(spark, holders=[holder(1, plan_start=dt.date(2020, 1, 1))])
    row = contacts.contact_list(t, as_of=None).select("TEMPO_DE_CASA", F.current_date().alias("today")).first()
    years = -(-((row.today - dt.date(2020, 1, 1)).days) // 30) // 12
    assert row.TEMPO_DE_CASA == f"{years} Anos"
