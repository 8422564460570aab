"""The contact list: eligible households, their members, cleaning and usage.

Plan shape, chosen for large inputs:

* Holders are filtered by the eligibility rules before any join; the filter
  reaches the Parquet scan. The four lookups are joined next; the small,
  fixed-size ones (statuses, payment methods, plans) fall under Spark's
  broadcast threshold, while addresses, which grows with holders, is only
  broadcast when its measured size allows and is shuffle-joined otherwise.
* Usage is counted per holder before it meets the members, with a partial
  aggregate before the shuffle, so the busiest household costs one row per
  input partition and members are never multiplied.
* Holder rows and dependent rows are stacked *before* they meet the household
  (one join on the household key). The household, and the interaction scan
  behind it, is therefore computed once rather than once per union branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions import (
    age_band,
    clean_phone,
    clean_text,
    clean_upper_text,
    completed_age,
    default_value,
    effective_price,
    tenure_days,
    tenure_label,
    usage_flag,
)
from contactflow.functions._cols import DateLike
from contactflow.operators import (
    all_of,
    count_by_key,
    in_list,
    inner_lookup,
    left_lookup,
    not_in_list,
    union_all,
    usable_phone,
)
from contactflow.rules import (
    DEFAULT_AS_OF,
    DEFAULT_RULES,
    DEPENDENT_TYPE,
    HOLDER_TYPE,
    ContactRules,
)
from contactflow.schemas import ROSTER_COLUMNS
from contactflow.sources.tables import Tables


def eligibility_steps(rules: ContactRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The holder eligibility rules, named, in the order they are applied.

    A NULL in a tested column fails its rule.
    """
    return [
        ("status", F.col("status_id") == F.lit(rules.active_status)),
        ("payment_method", in_list("payment_method_id", rules.payment_methods)),
        ("plan", not_in_list("plan_id", rules.excluded_plans)),
        ("age", F.col("age") >= F.lit(rules.min_holder_age)),
    ]


def is_eligible(rules: ContactRules = DEFAULT_RULES) -> Column:
    """All eligibility rules at once."""
    return all_of(c for _, c in eligibility_steps(rules))


def enrich_holders(holders: DataFrame, addresses: DataFrame, statuses: DataFrame,
                   payment_methods: DataFrame, plans: DataFrame) -> DataFrame:
    """Attach raw address, status, payment method and plan to every holder row.

    Left joins: a NULL or unmatched reference gives NULLs and keeps the row.
    """
    out = left_lookup(holders, addresses, "address_id",
                      {"postal_code": "CEP", "district": "BAIRRO", "city": "CIDADE"})
    out = left_lookup(out, statuses, "status_id", {"name": "STATUS"})
    out = left_lookup(out, payment_methods, "payment_method_id", {"name": "FORMA_PAGAMENTO"})
    return left_lookup(out, plans, "plan_id", {
        "name": "PLANO",
        "fee_booklet": "MENSALIDADE_CARNE",
        "fee_card": "MENSALIDADE_CARTAO_CREDITO",
    })


def _household_exprs() -> list[Column]:
    """Contract fields of an enriched holder row that all its members share."""
    return [
        F.col("id").alias("CLIENTE_ID"),
        F.col("plan_start").alias("DATA_INICIO_PLANO"),
        F.col("CEP"), F.col("BAIRRO"), F.col("CIDADE"),
        F.col("STATUS"), F.col("FORMA_PAGAMENTO"), F.col("PLANO"),
        F.col("payment_method_id").alias("FORMA_PAGAMENTO_ID"),
        F.col("MENSALIDADE_CARNE"), F.col("MENSALIDADE_CARTAO_CREDITO"),
        F.col("discounted_booklet").alias("VALOR_DESCONTO_CARNE"),
        F.col("discounted_card").alias("VALOR_DESCONTO_CARTAO_CREDITO"),
        F.col("contract_type").alias("TIPO_CONTRATO"),
    ]


def _holder_person_exprs() -> list[Column]:
    """A holder's own person fields, tagged TITULAR; the age is the stored one."""
    return [
        F.lit(HOLDER_TYPE).alias("TIPO"),
        F.col("id").alias("ID"),
        F.col("id").alias("CLIENTE_ID"),
        F.col("birth_date").alias("DATA_NASCIMENTO"),
        F.col("age").alias("IDADE"),
        F.col("name").alias("NOME"),
        F.col("gender").alias("GENERO"),
        F.col("phone").alias("TELEFONE_RAW"),
        F.col("tax_id").alias("CPF"),
        F.col("email").alias("EMAIL"),
    ]


def _enriched_eligible(tables: Tables, rules: ContactRules) -> DataFrame:
    eligible = tables.holders.filter(is_eligible(rules))
    return enrich_holders(eligible, tables.addresses, tables.statuses,
                          tables.payment_methods, tables.plans)


def households(tables: Tables, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """One row per eligible holder with the contract fields its members share."""
    return _enriched_eligible(tables, rules).select(*_household_exprs())


def holder_persons(holders: DataFrame) -> DataFrame:
    """A holder's own person fields, tagged TITULAR; the age is the stored one."""
    return holders.select(*_holder_person_exprs())


def dependent_persons(dependents: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """A dependent's own person fields, tagged DEPENDENTE.

    The age is computed from the birth date at as_of; gender is NULL.
    """
    return dependents.select(
        F.lit(DEPENDENT_TYPE).alias("TIPO"),
        F.col("id").alias("ID"),
        F.col("holder_id").alias("CLIENTE_ID"),
        F.col("birth_date").alias("DATA_NASCIMENTO"),
        completed_age("birth_date", as_of).alias("IDADE"),
        F.col("name").alias("NOME"),
        F.lit(None).cast("string").alias("GENERO"),
        F.col("mobile_phone").alias("TELEFONE_RAW"),
        F.col("tax_id").alias("CPF"),
        F.col("email").alias("EMAIL"),
    )


def persons(tables: Tables, rules: ContactRules = DEFAULT_RULES,
            as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Holder and dependent person rows, stacked; duplicates are kept.

    Holder rows are pre-filtered by eligibility (the household join would drop
    the others anyway), which shrinks the shuffle into that join.
    """
    return union_all(
        holder_persons(tables.holders.filter(is_eligible(rules))),
        dependent_persons(tables.dependents, as_of),
    )


def assemble_members(people: DataFrame, household: DataFrame) -> DataFrame:
    """Give every person its household's shared fields: one inner join on CLIENTE_ID.

    Persons whose household is absent (orphans, ineligible holders, NULL
    holder ids) drop out. Extra household columns (such as a usage count) are
    carried along after the 23 roster columns.
    """
    joined = people.join(household, on="CLIENTE_ID", how="inner")
    extra = [c for c in household.columns if c not in ROSTER_COLUMNS]
    return joined.select(*ROSTER_COLUMNS, *extra)


def eligible_holders(tables: Tables, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Eligible holders in the 23-column roster shape, nothing cleaned.

    One pass over holders: person and household fields come from the same
    enriched row, so no self-join is needed.
    """
    enriched = _enriched_eligible(tables, rules)
    shared = _household_exprs()[1:]
    return enriched.select(*_holder_person_exprs(), *shared).select(*ROSTER_COLUMNS)


def member_roster(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                  as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Eligible holders and their dependents in one 23-column shape."""
    return assemble_members(persons(tables, rules, as_of), households(tables, rules))


def normalize_contacts(roster: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Append cleaned phone, tenure days and cleaned postal code, district and city."""
    return roster.withColumns({
        "TELEFONE_LIMPO": clean_phone("TELEFONE_RAW"),
        "DIAS_CASA": tenure_days("DATA_INICIO_PLANO", as_of),
        "CEP_TRATADO": clean_text("CEP"),
        "BAIRRO_TRATADO": clean_upper_text("BAIRRO"),
        "CIDADE_TRATADA": clean_upper_text("CIDADE"),
    })


def qualifying_interactions(interactions: DataFrame, subjects: DataFrame,
                            rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Interactions whose subject is allow-listed and exists in subjects.

    The allow-list is tested on the fact column itself, so it reaches the
    Parquet scan as a pushed filter.
    """
    listed = interactions.filter(in_list("subject_id", rules.usage_subjects))
    return inner_lookup(listed, subjects, "subject_id")


def usage_by_holder(interactions: DataFrame, subjects: DataFrame,
                    rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """Qualifying interactions per holder id over all history: CLIENTE_ID, QTD.

    NULL holder ids form one group; ids without a holder row are counted too.
    """
    counts = count_by_key(qualifying_interactions(interactions, subjects, rules),
                          "holder_id", "QTD")
    return counts.select(F.col("holder_id").alias("CLIENTE_ID"), "QTD")


def with_usage(household: DataFrame, usage: DataFrame) -> DataFrame:
    """Attach the household's qualifying-interaction count (NULL when none)."""
    return household.join(usage, on="CLIENTE_ID", how="left")


def listed_phone(rules: ContactRules = DEFAULT_RULES) -> Column:
    """The cleaned phone passes the placeholder filter."""
    return usable_phone("TELEFONE_LIMPO", rules.phone_blocklist)


def contact_columns(rules: ContactRules = DEFAULT_RULES) -> list[Column]:
    """The 21 published columns of a normalized member row carrying QTD."""
    return [
        F.col("TIPO"), F.col("ID"), F.col("DATA_INICIO_PLANO"), F.col("DATA_NASCIMENTO"),
        F.col("IDADE"),
        age_band("IDADE", rules.age_bands, rules.invalid_age_label).alias("FAIXA_ETARIA"),
        F.col("NOME"), F.col("GENERO"),
        F.col("TELEFONE_LIMPO").alias("TELEFONE"),
        F.col("CPF"), F.col("EMAIL"),
        F.col("CEP_TRATADO").alias("CEP"),
        F.col("BAIRRO_TRATADO").alias("BAIRRO"),
        F.col("CIDADE_TRATADA").alias("CIDADE"),
        F.col("STATUS"), F.col("FORMA_PAGAMENTO"), F.col("PLANO"),
        tenure_label("DIAS_CASA").alias("TEMPO_DE_CASA"),
        effective_price("FORMA_PAGAMENTO_ID", "VALOR_DESCONTO_CARNE", "MENSALIDADE_CARNE",
                        "VALOR_DESCONTO_CARTAO_CREDITO", "MENSALIDADE_CARTAO_CREDITO",
                        rules.booklet_method, rules.card_method).alias("DESCONTO_VALOR"),
        default_value("TIPO_CONTRATO", rules.default_contract_type).alias("TIPO_CONTRATO"),
        usage_flag("QTD").alias("USO"),
    ]


def normalized_members(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                       as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Normalized roster members carrying their household's usage count QTD."""
    usage = usage_by_holder(tables.interactions, tables.subjects, rules)
    household = with_usage(households(tables, rules), usage)
    return normalize_contacts(assemble_members(persons(tables, rules, as_of), household), as_of)


def contact_list(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                 as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """The typed 21-column contact list: one row per member with a usable phone.

    The phone filter tests only the member's own phone, so Catalyst applies
    it to the person rows before the household join.
    """
    members = normalized_members(tables, rules, as_of)
    return members.filter(listed_phone(rules)).select(*contact_columns(rules))


def roster_persons(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                   as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Every roster member's own fields with the cleaned phone, without the household's.

    For reports that need no address, price or usage: it reads only holders
    and dependents.
    """
    people = persons(tables, rules, as_of).withColumn("TELEFONE_LIMPO", clean_phone("TELEFONE_RAW"))
    eligible = tables.holders.filter(is_eligible(rules)).select(F.col("id").alias("CLIENTE_ID"))
    return people.join(eligible, on="CLIENTE_ID")


def listed_members(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                   as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Roster members with a usable phone: their own fields, age band and published phone."""
    return roster_persons(tables, rules, as_of).filter(listed_phone(rules)).withColumns({
        "FAIXA_ETARIA": age_band("IDADE", rules.age_bands, rules.invalid_age_label),
        "TELEFONE": F.col("TELEFONE_LIMPO")})


def listed_holders(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                   as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Listed holders with plan start and tenure label, from one read of holders."""
    own = tables.holders.filter(is_eligible(rules)).withColumn("TELEFONE_LIMPO", clean_phone("phone"))
    return own.filter(listed_phone(rules)).withColumns({
        "TIPO": F.lit(HOLDER_TYPE), "DATA_INICIO_PLANO": F.col("plan_start"),
        "TEMPO_DE_CASA": tenure_label(tenure_days("plan_start", as_of))})


def with_price(holders: DataFrame, plans: DataFrame, rules: ContactRules = DEFAULT_RULES) -> DataFrame:
    """holders plus their effective monthly price as DESCONTO_VALOR."""
    out = left_lookup(holders, plans, "plan_id", {"fee_booklet": "MENSALIDADE_CARNE", "fee_card": "MENSALIDADE_CARTAO_CREDITO"})
    return out.withColumn("DESCONTO_VALOR", effective_price(
        "payment_method_id", "discounted_booklet", "MENSALIDADE_CARNE", "discounted_card", "MENSALIDADE_CARTAO_CREDITO",
        rules.booklet_method, rules.card_method))


def priced_holders(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                   as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Listed holders with payment method and effective price."""
    out = left_lookup(listed_holders(tables, rules, as_of), tables.payment_methods, "payment_method_id", {"name": "FORMA_PAGAMENTO"})
    return with_price(out, tables.plans, rules)


def rejected_phones(tables: Tables, rules: ContactRules = DEFAULT_RULES,
                    as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Roster members left out of the list because their cleaned phone is unusable.

    Together with contact_list it covers every roster member exactly once.
    """
    return (roster_persons(tables, rules, as_of).filter(~listed_phone(rules))
            .select("TIPO", "ID", "CLIENTE_ID", "TELEFONE_RAW", "TELEFONE_LIMPO"))

