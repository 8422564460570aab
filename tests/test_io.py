"""Sources and sinks: text tables, snapshots, stored queries, declared schemas and JDBC."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.schemas import HOLDERS
from contactflow.sources import storage
from contactflow.sources.snapshot import current_snapshot, measured_rows, publish_snapshot, read_snapshot
from contactflow.sources.stored_query import load_query_text, run_stored_query
from contactflow.sources.tables import MissingInputError, apply_schema, load_tables, read_table
from contactflow.sources.text_table import read_text_table, write_text_table
from tables import holder, make_tables

TRICKY = [("007", "", 'a, "quoted"\nline', "  padded\t "), ("1", "x", "", " "),
          ("a\rb", "c\r\nd", '"lead', "back\\slash"), ("#hash", "\t", "ç̃ é", "x,y")]


def test_text_table_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, "a string, b string, c string, d string")
    path = os.path.join(scratch, "table")
    write_text_table(df.repartition(2), path)
    back = read_text_table(spark, path)
    assert back.columns == ["a", "b", "c", "d"]
    assert all(f.dataType == T.StringType() for f in back.schema.fields)
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_table_header_is_first_line(spark, scratch):
    path = os.path.join(scratch, "table")
    write_text_table(spark.createDataFrame([("1", "2")], "x string, y string").coalesce(1), path)
    part = [n for n in os.listdir(path) if n.startswith("part-")][0]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        assert fh.readline().strip() == "x,y"


def test_snapshot_replace_and_skip_empty(spark, scratch):
    target = os.path.join(scratch, "target")
    big = spark.createDataFrame([("A", "1"), ("B", "2"), ("B", "3")], "t string, n string")
    first = publish_snapshot(big, target)
    assert first.published and first.rows_written == 3
    second = publish_snapshot(big.filter(F.col("t") == "A"), target)
    assert second.published and sorted(read_snapshot(spark, target).collect()) == [("A", "1")]
    empty = publish_snapshot(big.filter(F.lit(False)), target)
    assert not empty.published and empty.rows_written == 0
    assert sorted(read_snapshot(spark, target).collect()) == [("A", "1")]
    everything = spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(target)
    assert [tuple(r) for r in everything.collect()] == [("A", "1")]


def test_a_publish_without_a_row_count_is_an_error():
    class Uncounted:
        get: dict = {}

    with pytest.raises(RuntimeError, match="not counted"):
        measured_rows(Uncounted())


def test_failed_publish_keeps_previous_snapshot(spark, scratch):
    target = os.path.join(scratch, "target")
    good = spark.createDataFrame([("A", "1")], "t string, n string")
    publish_snapshot(good, target)
    before = current_snapshot(spark, target)
    failing = good.select("t", F.raise_error(F.lit("made-up failure for the test")).cast("string").alias("n"))
    with pytest.raises(Exception):
        publish_snapshot(failing, target)
    assert current_snapshot(spark, target) == before
    assert read_snapshot(spark, target).collect() == [("A", "1")]


def test_stored_query_missing_file_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_query_text(os.path.join(scratch, "absent.sql"))


def test_stored_query_keeps_accents(spark, scratch):
    path = os.path.join(scratch, "q.sql")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT 'Idade inválida' AS label, count(*) AS n FROM holders WHERE age >= :age")
    t = make_tables(spark, holders=[holder(1, age=30), holder(2, age=10)])
    row = run_stored_query(spark, path, t, {"age": 18}).collect()[0]
    assert row.label == "Idade inválida" and row.n == 1


def test_missing_table_or_column_fails(spark, scratch):
    with pytest.raises(MissingInputError):
        load_tables(spark, scratch, ["holders"])
    path = os.path.join(scratch, "holders.parquet")
    spark.createDataFrame([(1, "x")], "id bigint, name string").write.parquet(path)
    with pytest.raises(MissingInputError, match="lacks declared column"):
        read_table(spark, path, HOLDERS, "holders")


def test_apply_schema_casts_and_orders(spark):
    df = spark.createDataFrame([(3, 1)], "status_id bigint, id int")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("status_id", T.IntegerType())])
    out = apply_schema(df, schema, "t")
    assert out.schema == schema and out.collect() == [(1, 3)]


def test_fresh_folders_are_unique_and_under_checkpoint_root(spark):
    a, b = storage.fresh_folder(spark, "x"), storage.fresh_folder(spark, "x")
    assert a != b and a.startswith(storage.checkpoint_root(spark))


def test_table_scan_counts_every_stored_row(spark):
    from contactflow.sources.tables import table_row_counts
    t = make_tables(spark, holders=[holder(1), holder(1)])
    counts = dict(table_row_counts(t).collect())
    assert counts["holders"] == 2 and counts["interactions"] == 0 and len(counts) == 8


def test_date_literals_default(spark):
    from contactflow.functions import as_of_date
    assert spark.range(1).select(as_of_date(dt.date(2025, 2, 28))).collect()[0][0] == dt.date(2025, 2, 28)
    assert spark.range(1).select(as_of_date("2025-02-28")).collect()[0][0] == dt.date(2025, 2, 28)


def test_catalog_tables_and_cli(spark, scratch):
    from contactflow.__main__ import main
    from contactflow.sources.tables import load_catalog_tables
    t = make_tables(spark, holders=[holder(1), holder(2, age=10)])
    t.register_views()
    loaded = load_catalog_tables(spark)
    assert loaded.holders.count() == 2
    target = os.path.join(scratch, "published")
    tables_dir = os.path.join(scratch, "tables")
    for name, df in t.items():
        df.write.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    assert main(["refresh", "--tables", tables_dir, "--target", target]) == 0
    assert sorted(r.ID for r in read_snapshot(spark, target).collect()) == ["1"]
    assert main(["refresh", "--tables", os.path.join(scratch, "absent"), "--target", target]) == 1
    assert sorted(r.ID for r in read_snapshot(spark, target).collect()) == ["1"]


def test_unloaded_table_is_an_error(spark, sf0001):
    t = load_tables(spark, sf0001, ["holders"])
    assert [name for name, _ in t.items()] == ["holders"]
    with pytest.raises(MissingInputError, match="interactions"):
        t.interactions
