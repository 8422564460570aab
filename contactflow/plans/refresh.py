"""The refresh job: build the list, format it and replace the published snapshot."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions._cols import DateLike, as_of_date
from contactflow.plans.contacts import contact_list
from contactflow.plans.export import export_frame
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES, ContactRules
from contactflow.sources.snapshot import PublishResult, publish_snapshot
from contactflow.sources.tables import Tables

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("rows_written", T.LongType(), False),
    T.StructField("column_names", T.ArrayType(T.StringType(), False), False),
    T.StructField("published", T.BooleanType(), False),
])


def result_summary(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row: row_count of the frame and its column names in order, or the given ones.

    For a count alone, a frame with the same rows and fewer columns will do.

    The count is a distributed aggregate; the names are constants of the plan.
    """
    names = F.array(*[F.lit(c) for c in columns or df.columns])
    return df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", names.alias("column_names"))


def reference_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The date given, or today's in the session's time zone, as a value that no longer moves.

    A run asks once, when it starts, so that all its ages and tenures agree
    even if it passes midnight.
    """
    return spark.range(1).select(as_of_date(as_of)).first()[0]


def refresh_snapshot(tables: Tables, target: str, rules: ContactRules = DEFAULT_RULES,
                     as_of: DateLike = DEFAULT_AS_OF) -> PublishResult:
    """Publish the formatted contact list to target, unless it has no rows.

    The list, its formatting and the write form one plan: the write is the
    only pass over the tables, and the row count is observed while writing.
    Without a date (as_of=None) the list is as of today.
    """
    if as_of is None:
        as_of = reference_date(tables.holders.sparkSession)
    published = export_frame(contact_list(tables, rules, as_of), rules)
    result = publish_snapshot(published, target)
    log.info("refresh done: %d rows, published=%s", result.rows_written, result.published)
    return result


def summary_frame(spark: SparkSession, result: PublishResult) -> DataFrame:
    """The outcome of a publish as a one-row frame."""
    row = (int(result.rows_written), list(result.column_names), bool(result.published))
    return spark.createDataFrame([row], SUMMARY_SCHEMA)
