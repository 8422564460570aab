"""Usage counts per household, kept up to date batch by batch.

The table is plain Parquet, partitioned by period::

    table/period=<month, or number of a stream's batch>/   batch, CLIENTE_ID, QTD

Its rows say what each batch adds, and readers sum over them. A batch that is
applied again takes the place of its own rows by Spark's dynamic partition
overwrite, so nothing is counted twice, whether a job is run again or a stream
repeats its last batch after a crash. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contactflow.plans.contacts import qualifying_interactions
from contactflow.rules import DEFAULT_RULES, ContactRules
from contactflow.schemas import INTERACTIONS
from contactflow.sources import storage


SCHEMA = "batch string, CLIENTE_ID bigint, QTD bigint, period string"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(table) if storage.exists(spark, table) else spark.createDataFrame([], SCHEMA)


def _replace_periods(rows: DataFrame, table: str) -> None:
    (rows.repartition("period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(table))


def counted(interactions: DataFrame, subjects: DataFrame, batch: Column, period: Column, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Qualifying conversations per batch and holder, as the table stores them."""
    used = qualifying_interactions(interactions, subjects, rules)
    used = used.select(batch.cast("string").alias("batch"), F.col("holder_id").alias("CLIENTE_ID"), period.cast("string").alias("period"))
    return used.groupBy("batch", "CLIENTE_ID", "period").agg(F.count(F.lit(1)).alias("QTD")).select("batch", "CLIENTE_ID", "QTD", "period")


def store_days(interactions: DataFrame, subjects: DataFrame, table: str, day: Column, rules: ContactRules = DEFAULT_RULES) -> None:
    """Apply whole days of conversations, in one read: each replaces what the table had for it, other days of its month stay.

    A day without a qualifying conversation changes nothing.
    """
    spark = interactions.sparkSession
    folder = storage.fresh_folder(spark, "usage-days")
    counted(interactions, subjects, day, F.date_format(day, "yyyy-MM"), rules).write.parquet(folder)
    new = spark.read.schema(SCHEMA).parquet(folder)
    kept = (_stored(spark, table).join(new.select("period").distinct(), "period", "left_semi")
            .join(new.select("batch").distinct(), "batch", "left_anti"))
    _replace_periods(new.unionByName(kept), table)


def read_usage_counts(spark: SparkSession, table: str) -> DataFrame:
    """The count of each holder id over all batches; conversations without one form a row of their own."""
    return _stored(spark, table).groupBy("CLIENTE_ID").agg(F.sum("QTD").alias("QTD"))


def store_stream_batch(landed: DataFrame, subjects: DataFrame, table: str, number: int, rules: ContactRules = DEFAULT_RULES) -> None:
    """Put the counts of one batch of a stream into the table, in the place of an earlier attempt's."""
    _replace_periods(counted(landed, subjects, F.lit(number), F.lit(number), rules), table)


def start_usage_stream(spark: SparkSession, source: str, subjects: DataFrame, table: str,
                       checkpoint: str, rules: ContactRules = DEFAULT_RULES,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start counting conversations that land in source as Parquet files into table.

    The checkpoint folder records which files each batch read, so a stopped
    query resumes where it stopped. No watermark drops late conversations.
    available_now processes what has landed and stops (a scheduled run);
    otherwise the query keeps running with the given trigger interval.
    """
    reader = spark.readStream.schema(INTERACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def store(landed: DataFrame, number: int) -> None:
        store_stream_batch(landed, subjects, table, number, rules)

    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
