"""Queries kept as SQL text in UTF-8 files, run by Spark SQL over the inputs."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from contactflow.sources.tables import Tables


def load_query_text(path: str | Path, spark: SparkSession | None = None) -> str:
    """The text of a stored query; a missing or unreadable file is an error.

    Local paths are read directly as UTF-8. Paths with a scheme (hdfs://,
    s3a://, ...) are read through Spark.
    """
    text_path = str(path)
    if "://" in text_path and not text_path.startswith("file://"):
        if spark is None:
            raise ValueError("a SparkSession is needed to read " + text_path)
        rows = spark.read.text(text_path, wholetext=True).collect()
        if not rows:
            raise FileNotFoundError(text_path)
        return rows[0][0]
    local = Path(text_path.removeprefix("file://"))
    if not local.is_file():
        raise FileNotFoundError(f"stored query not found: {local}")
    return local.read_text(encoding="utf-8")


def run_stored_query(spark: SparkSession, path: str | Path, tables: Tables,
                     params: Mapping[str, object] | None = None) -> DataFrame:
    """Run one stored query over the input tables, registered under their names.

    Named parameters (':as_of') are bound as typed literals, never pasted
    into the text.
    """
    text = load_query_text(path, spark)
    tables.register_views()
    return spark.sql(text, args=dict(params or {}))
