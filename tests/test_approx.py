"""Approximate and top-k reports against exact answers on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from contactflow.jobs import reports
from contactflow.plans import reports as report_plans
from contactflow.functions import tenure_days


def test_tenure_quantiles_rank_within_one_percent(spark, sf001):
    from contactflow.rules import DEFAULT_AS_OF
    from contactflow.sources.tables import load_tables
    t = load_tables(spark, sf001, ["holders", "plans"])
    days = (report_plans.eligible_with_plan(t).select("PLANO", tenure_days("plan_start", DEFAULT_AS_OF).alias("d"))
            .filter(F.col("d").isNotNull()))
    groups = {}
    for r in days.collect():
        groups.setdefault(r.PLANO, []).append(r.d)
    for row in reports.approx_tenure_quantiles(spark, sf001).collect():
        values = sorted(groups[row.PLANO])
        n = len(values)
        assert row.holders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = q * n
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
