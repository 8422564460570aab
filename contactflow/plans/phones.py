"""Phone numbers inside free text: which ones can be dialled, and whom they reach.

Staff type several numbers into one cell, separated by '/', with remarks
around them. Here each part is judged by its digits alone. All of it is built
from column expressions, so Spark keeps it inside its generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.rules import DEFAULT_RULES, HOLDER_TYPE, ContactRules

COUNTRY = "55"


def digits(part: Column) -> Column:
    """The digits 0-9 of a text, in order."""
    return F.regexp_replace(part, "[^0-9]", "")


def _national(number: Column) -> Column:
    """The digits behind the country code of a full number, other digits as they are."""
    full = F.length(number).isin(12, 13) & number.startswith(COUNTRY)
    return F.when(full, F.substring(number, 3, 11)).otherwise(number)


def phone_fault(part: Column, rules: ContactRules = DEFAULT_RULES) -> Column:
    """Why a part holds no number to dial: missing, placeholder or invalid; NULL if it holds one."""
    found = digits(part)
    blocked = list(rules.phone_blocklist)
    return (F.when(part.isNull() | (found == ""), "missing")
            .when(found.isin(blocked) | _national(found).isin(blocked), "placeholder")
            .when(~F.length(_national(found)).isin(10, 11), "invalid"))


def dialled(part: Column, rules: ContactRules = DEFAULT_RULES) -> Column:
    """The number in international form without a plus sign, or NULL."""
    return F.when(phone_fault(part, rules).isNull(), F.concat(F.lit(COUNTRY), _national(digits(part))))


def _numbered(members: DataFrame, rules: ContactRules) -> DataFrame:
    parts = F.transform(F.split("TELEFONE", "/"), lambda part: dialled(part, rules))
    return members.withColumn("numbers", F.array_distinct(F.filter(parts, lambda number: number.isNotNull())))


def message_recipients(members: DataFrame, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """One row per number on the list, with the one person to address and how many members and households share it.

    members: TIPO, ID, CLIENTE_ID, NOME, TELEFONE. A holder goes before any
    dependent, then the smallest id. Members are counted per household first,
    so a number that very many share moves one row per household.
    """
    each = _numbered(members, rules).select("TIPO", "ID", "CLIENTE_ID", "NOME", F.explode("numbers").alias("NUMERO"))
    person = F.struct((F.col("TIPO") != HOLDER_TYPE).alias("later"), "ID", "CLIENTE_ID", "TIPO", "NOME")
    once = each.groupBy("NUMERO", "CLIENTE_ID", "TIPO", "ID").agg(F.min("NOME").alias("NOME"))
    shared = once.groupBy("NUMERO", "CLIENTE_ID").agg(F.min(person).alias("first"), F.count(F.lit(1)).alias("members"))
    return (shared.groupBy("NUMERO").agg(F.min("first").alias("first"), F.sum("members").alias("members"), F.count("CLIENTE_ID").alias("households"))
            .select("NUMERO", "first.TIPO", "first.ID", "first.CLIENTE_ID", "first.NOME", "members", "households"))


def members_without_number(members: DataFrame, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Listed members that no message reaches: their cell holds no number to dial."""
    return _numbered(members, rules).filter(F.size("numbers") == 0).select("TIPO", "ID", "CLIENTE_ID", "NOME", "TELEFONE")


def household_phone_quality(roster: DataFrame, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Per household its best phone, and each other phone with the reason why it isn't the one.

    roster: TIPO, ID, CLIENTE_ID, TELEFONE_RAW of all members. A household's
    phones are few, so they are ordered in one array.
    """
    parts = F.posexplode(F.coalesce(F.split("TELEFONE_RAW", "/"), F.array(F.lit(None).cast("string")))).alias("place", "phone")
    phones = roster.select("CLIENTE_ID", "TIPO", "ID", parts)
    phone = F.struct((F.col("TIPO") != HOLDER_TYPE).alias("later"), "ID", (F.col("place") + 1).alias("part"), "TIPO",
                     phone_fault(F.col("phone"), rules).alias("fault"), dialled(F.col("phone"), rules).alias("number"))
    ordered = phones.groupBy("CLIENTE_ID").agg(F.array_sort(F.collect_list(phone)).alias("phones"))
    chosen = F.array_position(F.transform("phones", lambda p: p["number"].isNotNull()), True).cast("int")
    ordered = ordered.withColumn("chosen", chosen)
    best = F.get("phones", F.col("chosen") - 1)
    others = F.filter("phones", lambda p, place: place != F.col("chosen") - 1)
    reason = lambda p: F.coalesce(p["fault"], F.when(p["number"] == F.col("NUMERO"), "repeated").otherwise("spare"))
    return (ordered.select("CLIENTE_ID", best["number"].alias("NUMERO"), best["TIPO"].alias("TIPO"), best["ID"].alias("ID"), others.alias("rest"))
            .select("CLIENTE_ID", "NUMERO", "TIPO", "ID", F.transform("rest", lambda p: F.struct(
                p["TIPO"].alias("TIPO"), p["ID"].alias("ID"), p["part"].alias("part"), reason(p).alias("reason"))).alias("others")))
