"""A SparkSession configured for the contact-list jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "contactflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  dataframe_debugging: bool = False) -> SparkSession:
    """Get or create a session with adaptive execution and a UTC clock.

    Adaptive execution re-plans joins from measured sizes, coalesces small
    shuffle partitions and splits skewed ones. shuffle_partitions is the
    upper bound it starts from; size it to the largest shuffle of the run.

    dataframe_debugging turns on PySpark's call-site capture, which adds the
    Python line to analysis errors but costs several JVM round trips per
    column expression while a plan is built (about a third of the build time
    of the contact list). It is a static setting, fixed when the session
    starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": str(dataframe_debugging).lower(),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
