"""Published snapshots: a folder whose rows are replaced as a whole, in one step.

A target has two places for rows and a small file that names the one in use::

    target/snapshot=a/    one of them holds the rows of the last successful publish,
    target/snapshot=b/    the other is empty
    target/_current       "a" or "b"

New rows go to the place not in use. Only when all are there does the small
file change, by one atomic rename, and then the old rows are cleared. Whenever
a run fails, readers find the old snapshot whole, or already the new one. One
run at a time may publish to a target. On an object store without an atomic
rename, publish through a table format instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contactflow.sources import storage
from contactflow.sources.text_table import read_text_table, write_text_table

log = logging.getLogger(__name__)

PLACES = ("a", "b")


@dataclass(frozen=True)
class PublishResult:
    """Outcome of one publish."""

    rows_written: int
    column_names: tuple[str, ...]
    published: bool
    snapshot_path: str | None


def _place(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/snapshot={name}"


def _pointer(target: str) -> str:
    return f"{target.rstrip('/')}/_current"


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """Path of the published rows in a target folder, if any."""
    name = storage.read_text(spark, _pointer(target))
    return _place(target, name) if name else None


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The published rows of a target folder as an all-string frame."""
    path = current_snapshot(spark, target)
    if path is None:
        raise FileNotFoundError(f"no published snapshot in {target}")
    return read_text_table(spark, path)


def measured_rows(observation: Observation) -> int:
    """The row count that Spark observed while writing; a missing one is an error, never zero."""
    rows = observation.get.get("rows")
    if rows is None:
        raise RuntimeError("the rows written were not counted")
    return int(rows)


def publish_snapshot(df: DataFrame, target: str) -> PublishResult:
    """Replace the published rows in target with the rows of df.

    One pass: the rows are counted by an observation while they are written.
    Zero rows leave the target's rows as they are and still succeed.
    """
    spark = df.sparkSession
    old = storage.read_text(spark, _pointer(target))
    new = PLACES[1] if old == PLACES[0] else PLACES[0]
    observation = Observation(f"publish-{storage.run_token()}")
    write_text_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), _place(target, new), "overwrite")
    rows = measured_rows(observation)
    log.info("result has %d rows; columns: %s", rows, ", ".join(df.columns))
    if rows == 0:
        log.warning("no rows: the published snapshot is left as it is")
    else:
        storage.replace_text(spark, _pointer(target), new)
        if old:
            _clear(df, _place(target, old))
    return PublishResult(rows, tuple(df.columns), rows > 0, current_snapshot(spark, target))


def _clear(df: DataFrame, path: str) -> None:
    """Overwrite rows no longer in use by an empty table. The new ones are published by then, so a failure only leaves a warning."""
    try:
        write_text_table(df.sparkSession.createDataFrame([], df.schema), path, "overwrite")
    except Exception:
        log.warning("the rows replaced in %s could not be cleared; the next publish overwrites them", path, exc_info=True)
