"""Billing reports: overdue instalments, and instalments that differ from the published price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions import clean_phone
from contactflow.functions._cols import DateLike, as_of_date
from contactflow.operators import usable_phone
from contactflow.plans.contacts import is_eligible, with_price
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES, ContactRules


def overdue_households(holders: DataFrame, payments: DataFrame, rules: ContactRules = DEFAULT_RULES,
                       as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Households with instalments due before as_of and not paid by its end: how many, how much and since when.

    Credits don't lower the debt. Instalments are summed per holder before the
    join, so a busy household is one row per partition.
    """
    today = as_of_date(as_of)
    unpaid = F.col("paid_at").isNull() | (F.col("paid_at") >= F.date_add(today, 1).cast("timestamp_ntz"))
    owed = payments.filter((F.col("due_date") < today) & (F.col("amount") > 0) & unpaid)
    debts = owed.groupBy(F.col("holder_id").alias("id")).agg(
        F.count(F.lit(1)).alias("instalments"), F.sum("amount").cast("decimal(20,2)").alias("amount_due"), F.min("due_date").alias("oldest_due"))
    phone = clean_phone("phone")
    return holders.select("id", "name", "phone").join(debts, "id").select(
        F.col("id").alias("CLIENTE_ID"), F.col("name").alias("NOME"), F.when(usable_phone(phone, rules.phone_blocklist), phone).alias("TELEFONE"),
        "instalments", "amount_due", "oldest_due", F.datediff(today, "oldest_due").alias("days_overdue"))


def billing_differences(holders: DataFrame, plans: DataFrame, payments: DataFrame, rules: ContactRules = DEFAULT_RULES,
                        as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Eligible households whose latest instalment isn't their monthly price, or that have no price or instalment.

    The latest instalment is that with the latest due date up to as_of, then
    the largest id; waived ones, credits and undated ones don't count.
    """
    due = payments.filter((F.col("amount") > 0) & (F.col("due_date") <= as_of_date(as_of)))
    latest = due.groupBy(F.col("holder_id").alias("id")).agg(F.max(F.struct("due_date", F.col("id").alias("payment"), "amount")).alias("last"))
    priced = with_price(holders.filter(is_eligible(rules)), plans, rules).select("id", F.col("DESCONTO_VALOR").alias("price"))
    billed = F.col("last.amount")
    return (priced.join(latest, "id", "left").filter(~F.coalesce(F.col("price") == billed, F.lit(False)))
            .select(F.col("id").alias("CLIENTE_ID"), "price", F.col("last.due_date").alias("due_date"), billed.alias("billed"),
                    (billed - F.col("price")).alias("difference")))
