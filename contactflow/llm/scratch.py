"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contactflow.sources.storage import fresh_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to a new folder under spark.checkpoint.dir and read it back.

    Later stages read the files instead of computing df again, and a lost
    executor costs no more than its own running tasks.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
