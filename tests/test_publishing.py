"""Publishing: the switch to new rows is one step, and a run without a date keeps to one date."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contactflow.jobs import publishing
from contactflow.plans import refresh
from contactflow.sources import snapshot, storage
from tables import dependent, holder, make_tables


def published(spark, target):
    return sorted(tuple(r) for r in snapshot.read_snapshot(spark, target).collect())


@pytest.mark.parametrize("step", ["write_text_table", "measured_rows"])
def test_old_rows_stay_readable_until_the_switch(spark, scratch, monkeypatch, step):
    old, new = (spark.createDataFrame(rows, "t string") for rows in ([("old",)], [("new",), ("newer",)]))
    snapshot.publish_snapshot(old, scratch)
    real = getattr(snapshot, step)

    def fails_after(*args):
        real(*args)
        assert published(spark, scratch) == [("old",)]
        raise OSError("made-up failure between writing and switching")

    monkeypatch.setattr(snapshot, step, fails_after)
    with pytest.raises(OSError):
        snapshot.publish_snapshot(new, scratch)
    assert published(spark, scratch) == [("old",)]
    monkeypatch.setattr(snapshot, step, real)
    assert snapshot.publish_snapshot(new, scratch).rows_written == 2
    assert published(spark, scratch) == [("new",), ("newer",)]


def test_a_failed_switch_keeps_the_old_rows_and_a_failed_clearing_the_new(spark, scratch, monkeypatch):
    rows = [spark.createDataFrame([(name,)], "t string") for name in ("first", "second", "third")]
    snapshot.publish_snapshot(rows[0], scratch)

    def fails(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(storage, "replace_text", fails)
        with pytest.raises(OSError):
            snapshot.publish_snapshot(rows[1], scratch)
    assert published(spark, scratch) == [("first",)]
    real = snapshot.write_text_table
    with monkeypatch.context() as m:
        m.setattr(snapshot, "write_text_table", lambda df, path, mode: real(df, path, mode) if df.count() else fails())
        snapshot.publish_snapshot(rows[1], scratch)
    assert published(spark, scratch) == [("second",)]
    snapshot.publish_snapshot(rows[2], scratch)
    left = spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(scratch)
    assert [tuple(r) for r in left.collect()] == [("third",)]


def saved_tables(spark, scratch):
    t = make_tables(spark, holders=[holder(1, plan_start=dt.date(2025, 1, 30)), holder(2)],
                    dependents=[dependent(7, 1, birth=dt.date(2015, 3, 1))])
    folder = os.path.join(scratch, "tables")
    for name, df in t.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_run_past_midnight_keeps_its_first_date(spark, scratch, monkeypatch):
    folder, target = saved_tables(spark, scratch), os.path.join(scratch, "target")
    clock = iter([dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 3, 2)])
    monkeypatch.setattr(refresh, "as_of_date", lambda as_of=None: F.lit(next(clock)))
    first = {(r.TIPO, r.ID): r.asDict() for r in publishing.scheduled_refresh(spark, folder, target=target).collect()}
    assert first["DEPENDENTE", "7"]["IDADE"] == "9" and first["TITULAR", "1"]["TEMPO_DE_CASA"] == "29 Dias"
    second = {(r.TIPO, r.ID): r.asDict() for r in publishing.scheduled_refresh(spark, folder, target=target).collect()}
    assert second["DEPENDENTE", "7"]["IDADE"] == "10" and second.keys() == first.keys()
    changed = {c for key in first for c in first[key] if first[key][c] != second[key][c]}
    assert changed <= {"IDADE", "FAIXA_ETARIA", "TEMPO_DE_CASA"} and "IDADE" in changed


def test_today_is_the_default_and_a_given_date_wins(spark, scratch):
    folder = saved_tables(spark, scratch)
    assert refresh.reference_date(spark) == spark.sql("SELECT current_date()").first()[0]
    given = publishing.scheduled_refresh(spark, folder, dt.date(2025, 2, 28)).filter("ID = '7'").first()
    assert given.IDADE == "9"


def test_no_rows_read_back_the_earlier_snapshot(spark, scratch):
    target, empty = os.path.join(scratch, "target"), os.path.join(scratch, "empty")
    for name, df in make_tables(spark).items():
        df.write.parquet(f"{empty}/{name}.parquet")
    assert publishing.scheduled_refresh(spark, empty, target=target).count() == 0
    publishing.scheduled_refresh(spark, saved_tables(spark, scratch), target=target)
    assert publishing.scheduled_refresh(spark, empty, target=target).count() == 3
