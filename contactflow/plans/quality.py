"""Validation reports: broken references, orphans, funnel counts and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.plans.contacts import eligibility_steps
from contactflow.rules import DEFAULT_RULES, ContactRules
from contactflow.sources.tables import Tables


def orphan_dependents(dependents: DataFrame, holders: DataFrame) -> DataFrame:
    """Dependents whose holder id is NULL or matches no holder.

    An anti join: NULL keys never match, so they are kept.
    """
    known = holders.select(F.col("id").alias("holder_id"))
    return dependents.join(known, on="holder_id", how="left_anti").select("id", "holder_id", "name")


def dangling_references(tables: Tables) -> DataFrame:
    """Per reference column of holders: values with no target row, and NULLs.

    Each count reads one holders column; the target side is an anti join
    (broadcast for the lookup tables, shuffled for addresses when large).
    """
    refs = [
        ("address", "address_id", tables.addresses),
        ("status", "status_id", tables.statuses),
        ("payment_method", "payment_method_id", tables.payment_methods),
        ("plan", "plan_id", tables.plans),
    ]
    parts = []
    for name, column, target in refs:
        values = tables.holders.select(column)
        unmatched = values.join(target.select(F.col("id").alias(column)), on=column, how="left_anti")
        counted = unmatched.agg(
            F.count(column).alias("missing"),
            F.count_if(F.col(column).isNull()).alias("nulls"))
        parts.append(counted.select(F.lit(name).alias("reference"), "missing", "nulls"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def eligibility_funnel(holders: DataFrame, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Holders left after each eligibility rule, applied cumulatively, in one scan."""
    aggs = [F.count(F.lit(1)).alias("n1")]
    labels = ["all"]
    passed = None
    for i, (name, test) in enumerate(eligibility_steps(rules), start=2):
        passed = test if passed is None else passed & test
        aggs.append(F.count_if(F.coalesce(passed, F.lit(False))).alias(f"n{i}"))
        labels.append(name)
    stacked = ", ".join(f"{i}, '{label}', n{i}" for i, label in enumerate(labels, start=1))
    return (holders.agg(*aggs)
            .selectExpr(f"stack({len(labels)}, {stacked}) AS (step_no, step, holders)")
            .select(F.col("step_no").cast("int"), "step", F.col("holders").cast("long")))


def redelivered_interactions(interactions: DataFrame) -> DataFrame:
    """Conversation ids stored more than once, with the number of copies."""
    counts = interactions.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


PERSON_KEYS = ("holder_id", "name", "tax_id", "birth_date")


def duplicate_people(dependents: DataFrame) -> DataFrame:
    """Dependents registered more than once under different ids.

    Rows are alike when holder, name, tax id and birth date are equal, NULL
    matching NULL (children often have no tax id). One row per registration
    in such a group, with the group's smallest id and its size. The list
    itself never merges them; this only reports them.

    Groups are counted with a partial aggregate, then joined back on the
    person key, so a very large group is split by skew handling instead of
    being gathered into one task.
    """
    groups = (dependents.groupBy(*PERSON_KEYS)
              .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
              .filter(F.col("copies") > 1))
    d, g = dependents.alias("d"), groups.alias("g")
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"g.{k}")) for k in PERSON_KEYS]
    joined = d.join(g, on=same[0] & same[1] & same[2] & same[3], how="inner")
    return joined.select("d.id", *[F.col(f"d.{k}") for k in PERSON_KEYS], "g.first_id", "g.copies")
