"""Row-level scenarios of the contact list on small made-up households."""

from __future__ import annotations

import datetime as dt

from contactflow.plans import contacts
from contactflow.plans.export import export_frame
from tables import D, dependent, holder, interaction, make_tables

AS_OF = dt.date(2025, 2, 28)


def listed(tables):
    rows = contacts.contact_list(tables, as_of=AS_OF).collect()
    return {(r.TIPO, r.ID): r for r in rows}


def test_holder_age_threshold_and_dependents(spark):
    t = make_tables(spark,
                    holders=[holder(1, age=18), holder(2, age=17), holder(3, age=None)],
                    dependents=[dependent(10, 1), dependent(20, 2), dependent(30, 3)])
    assert set(listed(t)) == {("TITULAR", 1), ("DEPENDENTE", 10)}


def test_null_and_excluded_plans_drop_household(spark):
    t = make_tables(spark, holders=[holder(1, plan=None), holder(2, plan=10), holder(3, plan=2)],
                    dependents=[dependent(10, 1), dependent(20, 2), dependent(30, 3)])
    assert set(listed(t)) == {("TITULAR", 3), ("DEPENDENTE", 30)}


def test_status_and_method_rules(spark):
    t = make_tables(spark, holders=[holder(1, status=1), holder(2, status=None), holder(3, method=12),
                                    holder(4, method=None), holder(5, method=13)])
    assert set(listed(t)) == {("TITULAR", 5)}


def test_child_dependent_is_kept_with_computed_age(spark):
    t = make_tables(spark, holders=[holder(1)], dependents=[dependent(10, 1, birth=dt.date(2020, 3, 1))])
    row = listed(t)[("DEPENDENTE", 10)]
    assert row.IDADE == 4 and row.FAIXA_ETARIA == "0 a 18" and row.GENERO is None


def test_orphan_dependent_dropped(spark):
    t = make_tables(spark, holders=[holder(1)], dependents=[dependent(10, 99), dependent(11, None)])
    assert set(listed(t)) == {("TITULAR", 1)}


def test_placeholder_phone_holder_keeps_dependent(spark):
    t = make_tables(spark, holders=[holder(1, phone="(51) 99999-9999")],
                    dependents=[dependent(10, 1, phone="(51) 98765-4321")])
    got = listed(t)
    assert set(got) == {("DEPENDENTE", 10)}
    assert got[("DEPENDENTE", 10)].TELEFONE == "51987654321"


def test_missing_address_and_plan_keep_member(spark):
    t = make_tables(spark, holders=[holder(1, address=77, plan=5)], addresses=[])
    row = listed(t)[("TITULAR", 1)]
    assert row.CEP is None and row.CIDADE is None and row.PLANO is None and row.DESCONTO_VALOR is None


def test_shared_phone_and_repeated_person_stay_separate(spark):
    t = make_tables(spark, holders=[holder(1)],
                    dependents=[dependent(10, 1, phone="(51) 91111-1111", name="Ana"),
                                dependent(11, 1, phone="(51) 91111-1111", name="Ana")])
    assert set(listed(t)) == {("TITULAR", 1), ("DEPENDENTE", 10), ("DEPENDENTE", 11)}


def test_equal_ids_in_both_tables_are_two_rows(spark):
    t = make_tables(spark, holders=[holder(5)], dependents=[dependent(5, 5)])
    assert set(listed(t)) == {("TITULAR", 5), ("DEPENDENTE", 5)}


def test_one_qualifying_interaction_marks_household(spark):
    t = make_tables(spark, holders=[holder(1), holder(2)],
                    dependents=[dependent(10, 1), dependent(20, 2)],
                    interactions=[interaction(1, 1, 4), interaction(2, 2, 3), interaction(3, 2, 97),
                                  interaction(4, 2, None), interaction(5, None, 4)])
    uso = {k: r.USO for k, r in listed(t).items()}
    assert uso == {("TITULAR", 1): "USOU", ("DEPENDENTE", 10): "USOU",
                   ("TITULAR", 2): "N.USOU", ("DEPENDENTE", 20): "N.USOU"}


def test_usage_counts_redeliveries_and_null_holder(spark):
    t = make_tables(spark, interactions=[interaction(1, 1, 4), interaction(1, 1, 4),
                                         interaction(2, None, 5), interaction(3, 8, 97)])
    got = {r.CLIENTE_ID: r.QTD for r in contacts.usage_by_holder(t.interactions, t.subjects).collect()}
    assert got == {1: 2, None: 1}


def test_price_and_contract_defaults(spark):
    t = make_tables(spark, holders=[
        holder(1, method=14, booklet=D("0.00")), holder(2, method=14, booklet=D("39.90")),
        holder(3, method=13, card=D("-1.00")), holder(4, method=13, plan=2, contract=""),
        holder(5, method=14, plan=2)])
    got = {k[1]: (r.DESCONTO_VALOR, r.TIPO_CONTRATO) for k, r in listed(t).items()}
    assert got == {1: (D("100.00"), "Contrato digital"), 2: (D("39.90"), "Contrato digital"),
                   3: (D("-1.00"), "Contrato digital"), 4: (D("80.00"), ""),
                   5: (None, "Contrato digital")}


def test_export_text_form(spark):
    t = make_tables(spark, holders=[holder(1, plan_start=None, birth=dt.date(2020, 3, 4),
                                           booklet=D("1234.50"))])
    row = export_frame(contacts.contact_list(t, as_of=AS_OF)).collect()[0]
    assert row.DATA_INICIO_PLANO == "" and row.DATA_NASCIMENTO == "04/03/2020"
    assert row.DESCONTO_VALOR == "1234,50" and row.TEMPO_DE_CASA == " Meses"
    assert row.ID == "1" and row.IDADE == "40"
    assert all(v is not None for v in row)


def test_roster_and_rejected_cover_everyone_once(spark):
    t = make_tables(spark, holders=[holder(1, phone=" - "), holder(2)],
                    dependents=[dependent(10, 1, phone="(00) 0000-0000"), dependent(20, 2)])
    kept = set(listed(t))
    rejected = {(r.TIPO, r.ID) for r in contacts.rejected_phones(t, as_of=AS_OF).collect()}
    roster = {(r.TIPO, r.ID) for r in contacts.member_roster(t, as_of=AS_OF).collect()}
    assert kept.isdisjoint(rejected) and kept | rejected == roster
