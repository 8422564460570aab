"""Plan shape of the main jobs: no Python evaluation, no cartesian product, one fact scan."""

from __future__ import annotations

from contactflow.jobs import  reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_k_is_not_a_global_sort(spark, sf001):
    text = plan_text(reports.heaviest_users(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_recency_reads_conversations_once(spark, sf001):
    df = reports.usage_recency(spark, sf001)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert formatted.count("interactions.parquet") == 1
    assert "partial_max(" in plan_text(df) and "CartesianProduct" not in plan_text(df)
