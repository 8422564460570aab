"""Usage recency of listed households on small made-up households."""

from __future__ import annotations

import datetime as dt

from contactflow.plans import contacts, reports
from tables import dependent, holder, interaction, make_tables

AS_OF = dt.date(2025, 2, 28)


def recency(tables):
    listed = contacts.listed_members(tables, as_of=AS_OF)
    qualifying = contacts.qualifying_interactions(tables.interactions, tables.subjects)
    return {r.CLIENTE_ID: r for r in reports.usage_recency(listed, qualifying, AS_OF).collect()}


def test_last_conversation_and_days_since(spark):
    t = make_tables(
        spark,
        holders=[holder(1), holder(2), holder(3), holder(4), holder(5), holder(6, status=1)],
        dependents=[dependent(10, 1)],
        interactions=[
            interaction(1, 1, 1, dt.datetime(2024, 6, 1, 9, 0)),
            interaction(2, 1, 2, dt.datetime(2025, 2, 28, 23, 59)),
            interaction(3, 1, 4, dt.datetime(2025, 3, 1, 0, 0)),   # after as_of: ignored
            interaction(4, 2, 3, dt.datetime(2025, 1, 1, 8, 0)),   # subject not on the allow-list
            interaction(5, 2, 97, dt.datetime(2025, 1, 1, 8, 0)),  # allow-listed but no subject row
            interaction(6, 3, 1, None),                            # no opening time
            interaction(7, 4, 1, dt.datetime(2025, 3, 5, 12, 0)),
            interaction(8, 5, 1, dt.datetime(2025, 1, 29, 7, 0)),
            interaction(8, 5, 1, dt.datetime(2025, 1, 29, 7, 0)),  # delivered twice
            interaction(9, 6, 1, dt.datetime(2025, 2, 1, 7, 0)),   # holder not listed
            interaction(10, None, 1, dt.datetime(2025, 2, 1, 7, 0)),
        ])
    got = recency(t)
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[1].last_conversation, got[1].days_since, got[1].USO) == (dt.date(2025, 2, 28), 0, "USOU")
    assert (got[2].last_conversation, got[2].days_since, got[2].USO) == (None, None, "N.USOU")
    assert (got[3].last_conversation, got[3].days_since, got[3].USO) == (None, None, "USOU")
    assert (got[4].last_conversation, got[4].days_since, got[4].USO) == (None, None, "USOU")
    assert (got[5].last_conversation, got[5].days_since) == (dt.date(2025, 1, 29), 30)


def test_household_listed_only_through_a_dependent(spark):
    t = make_tables(spark, holders=[holder(1, phone=" - "), holder(2, phone=" - ")], dependents=[dependent(10, 1)],
                    interactions=[interaction(1, 1, 1, dt.datetime(2025, 2, 1, 9, 0))])
    got = recency(t)
    assert set(got) == {1}
    assert (got[1].members, got[1].USO, got[1].days_since) == (1, "USOU", 27)


def test_one_row_per_household(spark):
    t = make_tables(spark, holders=[holder(1), holder(2)],
                    interactions=[interaction(i, 1, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i))
                                  for i in range(50)])
    got = recency(t)
    assert set(got) == {1, 2}
    assert got[1].last_conversation == dt.date(2024, 2, 19) and got[1].days_since == 375
    assert got[2].last_conversation is None
