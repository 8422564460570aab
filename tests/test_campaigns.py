"""Campaign, phone and billing reports on small made-up households; every number and name here is invented."""

from __future__ import annotations

import datetime as dt

from contactflow.plans import billing, campaigns, contacts, phones
from contactflow.schemas import PAYMENTS
from tables import D, dependent, holder, interaction, make_tables

AS_OF = dt.date(2025, 2, 28)


def at(*day, **time):
    return dt.datetime(*day, **time)


def test_months_add_up_without_gaps(spark):
    days = {1: ["2024-09-30", "2024-10-01", "2024-10-15", "2025-02-28"], 2: ["2024-10-02", "2024-11-30"], 3: ["2024-11-01"], None: ["2024-08-01"]}
    rows = [interaction(i, h, 1, dt.datetime.fromisoformat(d) + dt.timedelta(hours=23)) for h, ds in days.items() for i, d in enumerate(ds * 2)]
    rows.append(interaction(99, 4, 1, at(2025, 3, 1)))
    t = make_tables(spark, interactions=rows)
    got = [tuple(r) for r in campaigns.usage_movement_by_month(contacts.qualifying_interactions(t.interactions, t.subjects), AS_OF).orderBy("month").collect()]
    assert got == [(dt.date(2024, 9, 1), 1, 1, 0, 0, 0), (dt.date(2024, 10, 1), 2, 1, 1, 0, 0), (dt.date(2024, 11, 1), 2, 1, 1, 0, 1),
                   (dt.date(2024, 12, 1), 0, 0, 0, 0, 2), (dt.date(2025, 1, 1), 0, 0, 0, 0, 0), (dt.date(2025, 2, 1), 1, 0, 0, 1, 0)]
    for before, month in zip(got, got[1:]):
        assert month[1] == sum(month[2:5]) and before[1] == month[3] + month[5]
    assert campaigns.usage_movement_by_month(make_tables(spark).interactions, AS_OF).count() == 0


# What staff typed, with the number it holds or the reason why it holds none.
CELLS = {"(51) 98888-7777": "5551988887777", "+55 51 98888 7777 (mãe)": "5551988887777", "51 3333.4444": "555133334444", "988887777": "invalid",
         "54 51 98888-7777": "invalid", "sem telefone": "missing", "": "missing", None: "missing", "+55 (51) 99999-9999": "placeholder",
         "000000000": "placeholder", "(55) 98888-7777": "5555988887777"}


def test_numbers_in_free_text(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(c,) for c in CELLS], "cell string")
    got = {r[0]: r[1] for r in df.select("cell", F.coalesce(phones.dialled(F.col("cell")), phones.phone_fault(F.col("cell")))).collect()}
    assert got == CELLS


def test_one_person_per_number_and_the_others_kept_aside(spark):
    t = make_tables(spark, holders=[holder(5, phone="51988887777/51 3333-4444", name="Ana"), holder(9, phone="+5551988887777", name="Bia"),
                                    holder(7, phone="recado")],
                    dependents=[dependent(1, 5, phone="5133334444", name="Caio"), dependent(2, 9, phone="51 98888-7777/51988887777")])
    members = contacts.listed_members(t)
    got = {r.NUMERO: tuple(r)[1:] for r in phones.message_recipients(members).collect()}
    assert got == {"5551988887777": ("TITULAR", 5, 5, "Ana", 3, 2), "555133334444": ("TITULAR", 5, 5, "Ana", 2, 1)}
    assert [r.ID for r in phones.members_without_number(members).collect()] == [7]


def test_why_other_phones_were_not_chosen(spark):
    t = make_tables(spark, holders=[holder(5, phone="recado/51988887777/51988887777"), holder(6, phone=" - ")], dependents=[dependent(1, 5, phone="5133334444")])
    got = {r.CLIENTE_ID: r for r in phones.household_phone_quality(contacts.roster_persons(t)).collect()}
    assert tuple(got[5])[1:4] == ("5551988887777", "TITULAR", 5)
    assert [tuple(p) for p in got[5].others] == [("TITULAR", 5, 1, "missing"), ("TITULAR", 5, 3, "repeated"), ("DEPENDENTE", 1, 1, "spare")]
    assert tuple(got[6])[1:4] == (None, None, None) and [tuple(p) for p in got[6].others] == [("TITULAR", 6, 1, "missing")]


def test_a_household_is_listed_or_unreachable_never_both(spark):
    t = make_tables(spark, holders=[holder(1), holder(2, phone=" - "), holder(3, phone=" - "), holder(4, phone=" - ", status=1), holder(5, phone=" - ")],
                    dependents=[dependent(1, 2), dependent(2, 3, phone="51"), dependent(3, None)], addresses=[(3, "Rua A", "9\t0", " centro ", None, "RS")])
    silent = {r.CLIENTE_ID: r for r in campaigns.unreachable_households(t.holders, t.dependents, t.addresses).collect()}
    listed = {r.CLIENTE_ID for r in contacts.listed_members(t).collect()}
    assert listed == {1, 2} and silent.keys() == {3, 5}
    assert tuple(silent[3])[3:] == ("Rua A", "90", "CENTRO", None, "RS") and tuple(silent[5])[3:] == (None,) * 5


def test_overdue_counts_to_the_end_of_the_day(spark):
    t = make_tables(spark, holders=[holder(1, phone="51", status=1), holder(2), holder(3)])
    rows = [(1, 1, dt.date(2025, 2, 27), None, D("10.00")), (2, 1, dt.date(2024, 2, 29), at(2025, 3, 1), D("5.50")), (3, 1, dt.date(2025, 1, 1), None, D("-4.00")),
            (4, 2, AS_OF, None, D("9.00")), (5, 2, dt.date(2025, 2, 1), at(2025, 2, 28, hour=23), D("9.00")), (6, None, dt.date(2025, 2, 1), None, D("9.00")),
            (7, 3, None, None, D("9.00")), (8, 3, dt.date(2025, 2, 1), None, None), (9, 8, dt.date(2025, 2, 1), None, D("1.00"))]
    got = billing.overdue_households(t.holders, spark.createDataFrame(rows, PAYMENTS), as_of=AS_OF).collect()
    assert [tuple(r) for r in got] == [(1, "Holder 1", None, 2, D("15.50"), dt.date(2024, 2, 29), 365)]


def test_only_differing_or_missing_bills_are_reported(spark):
    t = make_tables(spark, holders=[holder(1), holder(2), holder(3), holder(4, plan=2), holder(5, status=1)])
    rows = [(1, 1, dt.date(2025, 1, 1), None, D("50.00")), (2, 1, dt.date(2025, 2, 1), None, D("100.00")), (3, 1, dt.date(2025, 3, 1), None, D("7.00")),
            (4, 2, dt.date(2025, 2, 1), None, D("100.00")), (5, 2, dt.date(2025, 2, 1), None, D("99.00")), (6, 3, dt.date(2025, 2, 1), None, D("0.00")),
            (7, 4, dt.date(2025, 2, 1), None, D("80.00"))]
    got = {r.CLIENTE_ID: tuple(r)[1:] for r in billing.billing_differences(t.holders, t.plans, spark.createDataFrame(rows, PAYMENTS), as_of=AS_OF).collect()}
    assert got == {2: (D("100.00"), dt.date(2025, 2, 1), D("99.00"), D("-1.00")), 3: (D("100.00"), None, None, None),
                   4: (None, dt.date(2025, 2, 1), D("80.00"), None)}


def test_weeks_after_a_campaign(spark):
    t = make_tables(spark, holders=[holder(1), holder(2), holder(3, phone=" - "), holder(4)], interactions=[
        interaction(1, 1, 1, at(2025, 1, 10, hour=23)), interaction(1, 1, 1, at(2025, 1, 10, hour=23)), interaction(2, 2, 1, at(2025, 1, 11)),
        interaction(3, 4, 1, at(2025, 1, 3, hour=23)), interaction(4, 4, 1, at(2025, 1, 6))])
    qualifying = contacts.qualifying_interactions(t.interactions, t.subjects)
    run = lambda as_of: sorted(tuple(r) for r in campaigns.campaign_response(t.holders, t.dependents, qualifying, dt.date(2025, 1, 3), as_of).collect())
    assert run(dt.date(2025, 1, 23)) == [("listed", 1, 2, 1, 0.5), ("listed", 2, 2, 1, 1.0), ("unlisted", 1, 1, 0, 0.0), ("unlisted", 2, 1, 0, 0.0)]
    assert run(dt.date(2025, 1, 9)) == []
