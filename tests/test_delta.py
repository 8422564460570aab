"""Differences between two versions of a keyed list, on made-up rows."""

from __future__ import annotations

from contactflow.plans.delta import list_delta


def test_added_removed_changed(spark):
    schema = "TIPO string, ID bigint, NOME string, TELEFONE string"
    before = spark.createDataFrame([
        ("TITULAR", 1, "Ana", "519"), ("TITULAR", 2, "Bia", None), ("DEPENDENTE", 1, "Caio", "518"),
        ("TITULAR", 4, None, None)], schema)
    after = spark.createDataFrame([
        ("TITULAR", 1, "Ana", "519"), ("TITULAR", 2, "Bia", "517"), ("TITULAR", 3, "Duda", "516"),
        ("TITULAR", 4, None, None)], schema)
    got = {(r.TIPO, r.ID): (r.change, r.NOME, r.TELEFONE) for r in list_delta(before, after).collect()}
    assert got == {("TITULAR", 2): ("changed", "Bia", "517"),
                   ("TITULAR", 3): ("added", "Duda", "516"),
                   ("DEPENDENTE", 1): ("removed", "Caio", "518")}


def test_identical_lists_have_no_delta(spark):
    df = spark.createDataFrame([("TITULAR", 1, None)], "TIPO string, ID bigint, NOME string")
    assert list_delta(df, df).count() == 0
