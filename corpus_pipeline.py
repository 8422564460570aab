"""From raw documents to a training mix: filter, drop copies and benchmark leaks, mask secrets, weigh sources.

Each stage takes the documents that the one before it kept. All but the last
return the columns of documents; the last returns each document as many times
as the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm import decontamination, mixing, ngram_join, quality_rules, secrets
from contactflow.llm.scratch import saved


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality_rules.fit_ngram_model(quality_rules.labelled_sample(docs, labels))
    return quality_rules.passing(docs, model)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, live secrets masked."""
    masked = secrets.redacted(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix: each document as often as the balance of sources asks."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("secret scans", no_secrets),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
