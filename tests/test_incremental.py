"""Incremental usage counts: daily batches, and the stream across restarts and crashes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contactflow.plans.contacts import usage_by_holder
from contactflow.streaming import usage_counts
from contactflow.streaming.usage_counts import read_usage_counts, start_usage_stream, store_days
from tables import interaction, make_tables

DAY = dt.datetime(2024, 1, 1, 9, 0)


@pytest.fixture()
def t(spark):
    rows = [interaction(i, None if i % 17 == 0 else 1 + i % 5, [4, 3, 97, 5, None][i % 5], DAY + dt.timedelta(days=i % 7)) for i in range(60)]
    return make_tables(spark, interactions=[*rows, interaction(0, None, 4, DAY)])


def exact(interactions, t):
    return {r.CLIENTE_ID: r.QTD for r in usage_by_holder(interactions, t.subjects).collect()}


def stored(spark, table):
    return {r.CLIENTE_ID: r.QTD for r in read_usage_counts(spark, table).collect()}


def test_daily_batches_add_up_and_may_be_applied_again(spark, scratch, t):
    table, day = os.path.join(scratch, "table"), F.to_date("logged_at")
    assert stored(spark, table) == {}
    early, late = t.interactions.filter(day <= "2024-01-03"), t.interactions.filter(day > "2024-01-03")
    for _ in range(2):
        store_days(early, t.subjects, table, day)
        assert stored(spark, table) == exact(early, t)
    store_days(late, t.subjects, table, day)
    store_days(t.interactions.filter(day == "2024-01-02"), t.subjects, table, day)
    assert stored(spark, table) == exact(t.interactions, t)


def test_a_failed_batch_leaves_the_table_as_it_was(spark, scratch, t):
    table, day = os.path.join(scratch, "table"), F.to_date("logged_at")
    store_days(t.interactions, t.subjects, table, day)
    broken = t.interactions.withColumn("holder_id", F.raise_error(F.lit("made-up failure for the test")).cast("long"))
    with pytest.raises(Exception):
        store_days(broken, t.subjects, table, day)
    assert stored(spark, table) == exact(t.interactions, t)


def test_stream_survives_restart(spark, scratch, t):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))
    run = lambda: start_usage_stream(spark, f"{landing}/*", t.subjects, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    first = t.interactions.filter("id < 30")
    first.repartition(3).write.parquet(os.path.join(landing, "w1"))
    run()
    assert stored(spark, table) == exact(first, t)
    t.interactions.filter("id >= 30").repartition(3).write.parquet(os.path.join(landing, "w2"))
    for _ in range(2):
        run()
        assert stored(spark, table) == exact(t.interactions, t)


@pytest.mark.parametrize("after_write", [False, True])
def test_stream_counts_once_after_a_crash(spark, scratch, monkeypatch, t, after_write):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))
    t.interactions.repartition(4).write.parquet(os.path.join(landing, "w1"))
    real, calls = usage_counts.store_stream_batch, []

    def dies_in_the_second_batch(*args):
        calls.append(args)
        if after_write or len(calls) != 2:
            real(*args)
        if len(calls) == 2:
            raise RuntimeError("made-up crash for the test")

    monkeypatch.setattr(usage_counts, "store_stream_batch", dies_in_the_second_batch)
    run = lambda: start_usage_stream(spark, f"{landing}/*", t.subjects, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    with pytest.raises(Exception):
        run()
    assert stored(spark, table) != exact(t.interactions, t)
    run()
    assert stored(spark, table) == exact(t.interactions, t)
