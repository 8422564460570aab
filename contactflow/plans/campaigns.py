"""Campaign planning and results: who can't be phoned, how usage moves by month, and what a campaign set off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions import clean_phone, clean_text, clean_upper_text
from contactflow.functions._cols import DateLike, as_of_date
from contactflow.operators import left_lookup, usable_phone
from contactflow.plans.contacts import is_eligible
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES, ContactRules


def reached_by_dependents(dependents: DataFrame, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """(id): holders with a dependent whose phone is usable, repeated per dependent."""
    usable = usable_phone(clean_phone("mobile_phone"), rules.phone_blocklist)
    return dependents.filter(usable & F.col("holder_id").isNotNull()).select(F.col("holder_id").alias("id"))


def unreachable_households(holders: DataFrame, dependents: DataFrame, addresses: DataFrame,
                           rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Eligible households in which nobody has a usable phone, with the address and email to write to.

    Holders with a usable phone of their own leave at the scan; only the rest
    meet the dependents.
    """
    silent = holders.filter(is_eligible(rules) & ~usable_phone(clean_phone("phone"), rules.phone_blocklist))
    silent = silent.join(reached_by_dependents(dependents, rules), "id", "left_anti")
    address = {c: c for c in ("street", "postal_code", "district", "city", "state")}
    return left_lookup(silent, addresses, "address_id", address).select(
        F.col("id").alias("CLIENTE_ID"), F.col("name").alias("NOME"), F.col("email").alias("EMAIL"), "street",
        clean_text("postal_code").alias("CEP"), clean_upper_text("district").alias("BAIRRO"), clean_upper_text("city").alias("CIDADE"), "state")


def usage_movement_by_month(qualifying: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month how many households were active: new, retained from the month before, returned; and how many lapsed.

    Each household's months are compared with their neighbours by a window; a
    household has at most one row per month there, however busy it is. The
    monthly sums are few and are laid onto a calendar without gaps.
    """
    today = as_of_date(as_of)
    opened = qualifying.filter(F.col("holder_id").isNotNull() & (F.col("opened_at") < F.date_add(today, 1).cast("timestamp_ntz")))
    months = opened.select("holder_id", F.trunc("opened_at", "MM").alias("month")).distinct()
    own = Window.partitionBy("holder_id").orderBy("month")
    before, after, following = F.lag("month").over(own), F.lead("month").over(own), F.add_months("month", 1)
    kind = (F.when(before.isNull(), "first_time").when(F.add_months(before, 1) == F.col("month"), "retained").otherwise("returned"))
    moves = months.select("month", kind.alias("kind"), F.when(after.isNull() | (after > following), following).alias("lapse"))
    events = moves.select(F.explode(F.array(F.struct("month", "kind"), F.struct(F.col("lapse").alias("month"), F.lit("lapsed").alias("kind")))).alias("e"))
    kinds = ("first_time", "retained", "returned", "lapsed")
    counts = events.select("e.*").filter("month IS NOT NULL").groupBy("month").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    whole = counts.agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", F.struct(*kinds)))).alias("found"))
    calendar = F.explode(F.sequence("first", F.trunc(today, "MM"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    found = {k: F.coalesce(F.try_element_at("found", F.col("month"))[k], F.lit(0)) for k in kinds}
    return whole.select("found", calendar).select("month", (found["first_time"] + found["retained"] + found["returned"]).alias("active"),
                                                  *[found[k].alias(k) for k in kinds])


def campaign_response(holders: DataFrame, dependents: DataFrame, qualifying: DataFrame, campaign_day: DateLike,
                      as_of: DateLike = DEFAULT_AS_OF, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Per audience and week after a campaign: households that had never used the service, and how many began to.

    The audiences are households on the contact list and those it doesn't
    reach. Only whole weeks up to as_of count.
    """
    day, today = as_of_date(campaign_day), as_of_date(as_of)
    first = qualifying.groupBy(F.col("holder_id").alias("id")).agg(F.to_date(F.min("opened_at")).alias("began"))
    reached = reached_by_dependents(dependents, rules).distinct().withColumn("reached", F.lit(True))
    own = usable_phone(clean_phone("phone"), rules.phone_blocklist)
    silent = holders.filter(is_eligible(rules)).select("id", own.alias("own")).join(first, "id", "left").filter(
        F.col("began").isNull() | (F.col("began") > day))
    week = F.ceil(F.datediff("began", day) / 7).cast("int")
    counts = (silent.join(reached, "id", "left")
              .groupBy(F.when(F.col("own") | F.col("reached"), "listed").otherwise("unlisted").alias("audience"), week.alias("began_in"))
              .agg(F.count(F.lit(1)).alias("n")))
    weeks = F.floor(F.datediff(today, day) / 7).cast("int")
    grid = (holders.sparkSession.range(1).select(F.explode(F.array(F.lit("listed"), F.lit("unlisted"))).alias("audience"))
            .withColumn("week", F.explode(F.filter(F.sequence(F.lit(0), F.greatest(weeks, F.lit(0))), lambda w: w > 0))))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    out = grid.join(counts, "audience", "left").groupBy("audience", "week").agg(
        total(F.lit(True)).alias("households"), total(F.col("began_in") == F.col("week")).alias("started"),
        total(F.col("began_in") <= F.col("week")).alias("so_far"))
    share = F.when(F.col("households") > 0, F.col("so_far") / F.col("households"))
    return out.select("audience", "week", "households", "started", share.alias("share"))
