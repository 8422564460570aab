"""Reports over the contact list and its inputs.

Every report is an aggregation planned as partial aggregates before the
shuffle, so hot keys (one city, one plan, one busy household) cost one row
per input partition. The only ordered output is the top-k report, which
Spark plans as a per-partition top-k followed by a merge, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions import tenure_days, usage_flag
from contactflow.functions._cols import DateLike, as_of_date
from contactflow.operators import count_by_key, in_list, inner_lookup, left_lookup
from contactflow.plans.contacts import is_eligible, with_usage
from contactflow.rules import (
    DEFAULT_AS_OF,
    DEFAULT_RULES,
    HOLDER_TYPE,
    NOT_USED_LABEL,
    ContactRules,
)
from contactflow.sources.tables import Tables


def non_user_contacts(contacts: DataFrame) -> DataFrame:
    """The campaign list: listed members whose household never used the service."""
    return (contacts.filter(F.col("USO") == NOT_USED_LABEL)
            .select("TIPO", "ID", "NOME", "TELEFONE", "EMAIL", "CIDADE", "PLANO", "FAIXA_ETARIA"))


def contacts_by_city(contacts: DataFrame) -> DataFrame:
    """Listed members per cleaned city and usage flag; NULL city is one group."""
    return contacts.groupBy("CIDADE", "USO").agg(F.count(F.lit(1)).alias("members"))


def age_band_summary(contacts: DataFrame) -> DataFrame:
    """Listed members per member type and age band."""
    return contacts.groupBy("TIPO", "FAIXA_ETARIA").agg(F.count(F.lit(1)).alias("members"))


def tenure_summary(contacts: DataFrame) -> DataFrame:
    """Listed holders per tenure label."""
    return (contacts.filter(F.col("TIPO") == HOLDER_TYPE)
            .groupBy("TEMPO_DE_CASA").agg(F.count(F.lit(1)).alias("holders")))


def price_by_payment_method(contacts: DataFrame) -> DataFrame:
    """Monthly revenue of listed holders per payment method.

    Only holder rows count, since dependents repeat their holder's price.
    The total is an exact decimal sum; mean is NULL when nothing is priced.
    """
    agg = (contacts.filter(F.col("TIPO") == HOLDER_TYPE)
           .groupBy("FORMA_PAGAMENTO")
           .agg(F.count(F.lit(1)).alias("holders"),
                F.count("DESCONTO_VALOR").alias("priced"),
                F.sum("DESCONTO_VALOR").cast("decimal(20,2)").alias("total")))
    mean = F.when(F.col("priced") > 0,
                  F.col("total").cast("double") / F.col("priced").cast("double"))
    return agg.withColumn("mean", mean)


def shared_phones(contacts: DataFrame) -> DataFrame:
    """Cleaned phones held by two or more listed rows, with how many hold them."""
    counts = contacts.groupBy("TELEFONE").agg(F.count(F.lit(1)).alias("members"))
    return counts.filter(F.col("members") >= 2)


def eligible_with_plan(tables: Tables, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Eligible holders with their plan name (NULL for unknown plans)."""
    eligible = tables.holders.filter(is_eligible(rules))
    return left_lookup(eligible, tables.plans, "plan_id", {"name": "PLANO"})


def usage_rate_by_plan(tables: Tables, usage: DataFrame,
                       rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Per plan: eligible holders, those with qualifying usage, and their share."""
    holders = eligible_with_plan(tables, rules).select(F.col("id").alias("CLIENTE_ID"), "PLANO")
    joined = with_usage(holders, usage)
    agg = joined.groupBy("PLANO").agg(F.count(F.lit(1)).alias("holders"),
                                      F.count("QTD").alias("used"))
    return agg.withColumn("share", F.col("used").cast("double") / F.col("holders").cast("double"))


def approx_tenure_quantiles(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                            as_of: DateLike = DEFAULT_AS_OF,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of eligible holders' tenure days per plan.

    percentile_approx keeps a bounded sketch per group, merged across
    partitions; its rank error is at most holders / accuracy.
    """
    days = (eligible_with_plan(tables, rules)
            .select("PLANO", tenure_days("plan_start", as_of).alias("d"))
            .filter(F.col("d").isNotNull()))
    agg = days.groupBy("PLANO").agg(
        F.count(F.lit(1)).alias("holders"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("PLANO", "holders",
                      F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def subject_usage(interactions: DataFrame, subjects: DataFrame,
                  rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Qualifying interactions per subject, with the subject's name.

    Counted before the subject lookup, so the join sees one row per subject.
    """
    listed = interactions.filter(in_list("subject_id", rules.usage_subjects))
    counts = count_by_key(listed, "subject_id", "interactions")
    named = inner_lookup(counts, subjects, "subject_id", {"name": "subject_name"})
    return named.select("subject_id", "subject_name", "interactions")


def heaviest_users(usage: DataFrame, k: int = 100) -> DataFrame:
    """The k households with most qualifying interactions; ties by lower id.

    The limit is the report itself. Spark keeps a top-k per partition and
    merges them, so only k rows per partition move; ranks are numbered on
    those k rows.
    """
    top = (usage.filter(F.col("CLIENTE_ID").isNotNull())
           .orderBy(F.col("QTD").desc(), F.col("CLIENTE_ID").asc())
           .limit(k))
    order = Window.orderBy(F.col("QTD").desc(), F.col("CLIENTE_ID").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rnk"), "CLIENTE_ID", "QTD")


def approx_used_households(qualifying: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Approximate count of distinct non-NULL holder ids among qualifying rows.

    HyperLogLog++ sketches are built per partition and merged, so memory is
    fixed whatever the number of households; repeated rows do not change it.
    """
    ids = qualifying.filter(F.col("holder_id").isNotNull())
    return ids.agg(F.approx_count_distinct("holder_id", relative_error).alias("households"))


def channel_usage(qualifying: DataFrame) -> DataFrame:
    """Qualifying conversations and distinct households per service channel.

    Channel spellings are normalized (outer spaces trimmed, upper-cased);
    NULL is a channel of its own. Counted per (channel, household) first, so
    a busy household is one row per partition before the final count, and
    distinct households are exact without a global distinct.
    """
    channel = F.upper(F.btrim(F.col("channel"), F.lit(" "))).alias("channel")
    per_household = (qualifying.select(channel, "holder_id")
                     .groupBy("channel", "holder_id").agg(F.count(F.lit(1)).alias("n")))
    return per_household.groupBy("channel").agg(
        F.sum("n").cast("long").alias("interactions"),
        F.count("holder_id").alias("households"))


def household_tenure_cohorts(contacts: DataFrame) -> DataFrame:
    """Listed holders per plan-start year and tenure label, to size campaigns by seniority.

    The year is NULL for holders without a plan start (their label is ' Meses').
    """
    holders = contacts.filter(F.col("TIPO") == HOLDER_TYPE)
    return (holders.groupBy(F.year("DATA_INICIO_PLANO").alias("start_year"), "TEMPO_DE_CASA")
            .agg(F.count(F.lit(1)).alias("holders")))


def usage_recency(members: DataFrame, qualifying: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Per household with a listed member: how many are listed, its usage flag, last conversation and days since.

    members has one row per listed member. Only conversations opened on or
    before as_of can be the last one; a household with none gets NULL for both.
    The flag counts conversations of any time, as in the list. One aggregate
    serves both, so conversations are read once and a busy household moves one
    row per partition.
    """
    today = as_of_date(as_of)
    before_end = F.col("opened_at") < F.date_add(today, 1).cast("timestamp_ntz")
    used = qualifying.groupBy(F.col("holder_id").alias("CLIENTE_ID")).agg(
        F.count(F.lit(1)).alias("QTD"), F.to_date(F.max(F.when(before_end, F.col("opened_at")))).alias("last_conversation"))
    listed = members.groupBy("CLIENTE_ID").agg(F.count(F.lit(1)).alias("members"))
    return listed.join(used, on="CLIENTE_ID", how="left").select(
        "CLIENTE_ID", "members", usage_flag("QTD").alias("USO"), "last_conversation",
        F.datediff(today, "last_conversation").alias("days_since"))
