"""Incremental jobs: daily upserts into a stored usage count table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.jobs.scalar import USAGE_BY_HOLDER_SQL
from contactflow.sources.storage import fresh_folder
from contactflow.sources.tables import load_tables
from contactflow.streaming.usage_counts import read_usage_counts, store_days


def usage_counts_merge(spark: SparkSession, tables_dir: str, store: str | None = None,
                       since: dt.date | None = None) -> DataFrame:
    """Merge conversations into a table of usage counts, one batch per calendar date of logged_at.

    A daily run gives the first date it may find new rows for as since; the
    bound is on logged_at itself, so the scan skips older rows. Returns the
    counts over all batches.
    """
    store = store or fresh_folder(spark, "usage-store")
    t = load_tables(spark, tables_dir, ["interactions", "subjects"])
    recent = t.interactions
    if since is not None:
        recent = recent.filter(F.col("logged_at") >= F.lit(since).cast("timestamp_ntz"))
    store_days(recent, t.subjects, store, F.to_date("logged_at"))
    return read_usage_counts(spark, store)


USAGE_COUNTS_MERGE_SQL = USAGE_BY_HOLDER_SQL
