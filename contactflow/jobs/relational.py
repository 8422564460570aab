"""Jobs that apply one relational operator to the input tables.

Each job returns the lazy result; beside it is DuckDB SQL over the same
tables stating the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import functions as fn
from contactflow.jobs.scalar import USAGE_BY_HOLDER_SQL
from contactflow.operators import (
    append_columns as append_operator,
    count_by_key as count_operator,
    in_list,
    inner_lookup,
    not_in_list,
    project_rename as project_operator,
    tag_and_pad as tag_operator,
    union_all as union_operator,
    usable_phone,
)
from contactflow.plans import contacts
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEPENDENT_TYPE, HOLDER_TYPE
from contactflow.sources.tables import load_tables

# DuckDB form of the holder eligibility test, over a holders alias c.
ELIGIBLE_HOLDER_SQL = """
c.status_id = 3 AND c.payment_method_id IN (13, 14)
AND c.plan_id NOT IN (10, 19, 20) AND c.age >= 18
"""

PHONE_BLOCKLIST_SQL = """('000000000', '0000000000', '00000000000', '51', '51000000', '51000000000',
 '51900000000', '51999988888', '51999999999', '99999999999', '')"""


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder columns picked, renamed and ordered into the published names."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return project_operator(h, [
        ("id", "ID"), ("plan_start", "DATA_INICIO_PLANO"), ("birth_date", "DATA_NASCIMENTO"),
        ("age", "IDADE"), ("name", "NOME"), ("gender", "GENERO"), ("phone", "TELEFONE_RAW"),
        ("tax_id", "CPF"), ("email", "EMAIL"),
    ])


PROJECT_RENAME_SQL = """
SELECT id AS ID, plan_start AS DATA_INICIO_PLANO, birth_date AS DATA_NASCIMENTO, age AS IDADE,
       name AS NOME, gender AS GENERO, phone AS TELEFONE_RAW, tax_id AS CPF, email AS EMAIL
FROM holders
"""


def tag_and_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependent rows tagged DEPENDENTE, with a NULL gender column."""
    d = load_tables(spark, tables_dir, ["dependents"]).dependents
    tagged = tag_operator(d.select(F.col("id").alias("ID"), F.col("name").alias("NOME")),
                          "TIPO", DEPENDENT_TYPE, {"GENERO": "string"})
    return tagged.select("TIPO", "ID", "NOME", "GENERO")


TAG_AND_PAD_SQL = """
SELECT 'DEPENDENTE' AS TIPO, id AS ID, name AS NOME, CAST(NULL AS VARCHAR) AS GENERO FROM dependents
"""


def append_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address column plus the three cleaned address columns."""
    a = load_tables(spark, tables_dir, ["addresses"]).addresses
    return append_operator(a, {
        "CEP_TRATADO": fn.clean_text("postal_code"),
        "BAIRRO_TRATADO": fn.clean_upper_text("district"),
        "CIDADE_TRATADA": fn.clean_upper_text("city"),
    })


APPEND_COLUMNS_SQL = """
SELECT *, trim(replace(postal_code, chr(9), ''), ' ') AS CEP_TRATADO,
       upper(trim(replace(district, chr(9), ''), ' ')) AS BAIRRO_TRATADO,
       upper(trim(replace(city, chr(9), ''), ' ')) AS CIDADE_TRATADA
FROM addresses
"""


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders with the active status and a stored age of at least 18."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    r = DEFAULT_RULES
    kept = h.filter((F.col("status_id") == r.active_status) & (F.col("age") >= r.min_holder_age))
    return kept.select("id", "status_id", "age")


FILTER_COMPARE_SQL = "SELECT id, status_id, age FROM holders WHERE status_id = 3 AND age >= 18"


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions whose subject is on the usage allow-list."""
    i = load_tables(spark, tables_dir, ["interactions"]).interactions
    return i.filter(in_list("subject_id", DEFAULT_RULES.usage_subjects)).select("id", "holder_id", "subject_id")


FILTER_IN_SQL = """
SELECT id, holder_id, subject_id FROM interactions
WHERE subject_id IN (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27,
                     28, 29, 30, 33, 34, 36, 39, 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64,
                     65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97)
"""


def filter_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders not on an excluded plan; a NULL plan is excluded too."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.filter(not_in_list("plan_id", DEFAULT_RULES.excluded_plans)).select("id", "plan_id")


FILTER_NOT_IN_SQL = "SELECT id, plan_id FROM holders WHERE plan_id NOT IN (10, 19, 20)"


def filter_placeholder_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders whose cleaned phone is present and not a placeholder."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    cleaned = h.select("id", fn.clean_phone("phone").alias("TELEFONE"))
    return cleaned.filter(usable_phone("TELEFONE", DEFAULT_RULES.phone_blocklist))


FILTER_PLACEHOLDER_PHONES_SQL = f"""
SELECT id, TELEFONE FROM (SELECT id, translate(phone, ' ()-', '') AS TELEFONE FROM holders)
WHERE TELEFONE IS NOT NULL AND TELEFONE NOT IN {PHONE_BLOCKLIST_SQL}
"""


def left_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every holder with raw address, status, payment method and plan fields."""
    t = load_tables(spark, tables_dir, ["holders", "addresses", "statuses", "payment_methods", "plans"])
    e = contacts.enrich_holders(t.holders, t.addresses, t.statuses, t.payment_methods, t.plans)
    return e.select("id", "CEP", "BAIRRO", "CIDADE", "STATUS", "FORMA_PAGAMENTO", "PLANO",
                    "MENSALIDADE_CARNE", "MENSALIDADE_CARTAO_CREDITO")


LEFT_ENRICH_SQL = """
SELECT c.id, e.postal_code AS CEP, e.district AS BAIRRO, e.city AS CIDADE, s.name AS STATUS,
       m.name AS FORMA_PAGAMENTO, p.name AS PLANO, p.fee_booklet AS MENSALIDADE_CARNE,
       p.fee_card AS MENSALIDADE_CARTAO_CREDITO
FROM holders c
LEFT JOIN addresses e ON c.address_id = e.id
LEFT JOIN statuses s ON c.status_id = s.id
LEFT JOIN payment_methods m ON c.payment_method_id = m.id
LEFT JOIN plans p ON c.plan_id = p.id
"""


def inherit_from_holder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependents of eligible holders with that holder's contract fields."""
    t = load_tables(spark, tables_dir, ["holders", "dependents"])
    eligible = t.holders.filter(contacts.is_eligible(DEFAULT_RULES)).select(
        F.col("id").alias("CLIENTE_ID"), "plan_start", "payment_method_id", "plan_id",
        "contract_type", "discounted_booklet", "discounted_card")
    deps = t.dependents.select(F.col("id").alias("ID"), F.col("holder_id").alias("CLIENTE_ID"))
    joined = deps.join(eligible, on="CLIENTE_ID", how="inner")
    return joined.select("ID", "CLIENTE_ID", "plan_start", "payment_method_id", "plan_id",
                         "contract_type", "discounted_booklet", "discounted_card")


INHERIT_FROM_HOLDER_SQL = f"""
SELECT d.id AS ID, c.id AS CLIENTE_ID, c.plan_start, c.payment_method_id, c.plan_id,
       c.contract_type, c.discounted_booklet, c.discounted_card
FROM dependents d JOIN holders c ON d.holder_id = c.id
WHERE {ELIGIBLE_HOLDER_SQL}
"""


def inner_join_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions whose subject exists, with the subject's name."""
    t = load_tables(spark, tables_dir, ["interactions", "subjects"])
    joined = inner_lookup(t.interactions, t.subjects, "subject_id", {"name": "subject_name"})
    return joined.select("id", "holder_id", "subject_id", "subject_name")


INNER_JOIN_SUBJECTS_SQL = """
SELECT i.id, i.holder_id, i.subject_id, s.name AS subject_name
FROM interactions i JOIN subjects s ON i.subject_id = s.id
"""


def left_join_usage(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every roster member with its household's qualifying-interaction count."""
    t = load_tables(spark, tables_dir, ["holders", "dependents", "interactions", "subjects"])
    usage = contacts.usage_by_holder(t.interactions, t.subjects)
    roster = contacts.roster_persons(t, DEFAULT_RULES, as_of).select("TIPO", "ID", "CLIENTE_ID")
    return roster.join(usage, on="CLIENTE_ID", how="left").select("TIPO", "ID", "CLIENTE_ID", "QTD")


# DuckDB form of the roster keys: eligible holders and their dependents.
ROSTER_KEYS_SQL = f"""
SELECT 'TITULAR' AS TIPO, c.id AS ID, c.id AS CLIENTE_ID FROM holders c WHERE {ELIGIBLE_HOLDER_SQL}
UNION ALL
SELECT 'DEPENDENTE', d.id, c.id FROM dependents d JOIN holders c ON d.holder_id = c.id
WHERE {ELIGIBLE_HOLDER_SQL}
"""

LEFT_JOIN_USAGE_SQL = f"""
WITH r AS ({ROSTER_KEYS_SQL}), u AS ({USAGE_BY_HOLDER_SQL})
SELECT r.TIPO, r.ID, r.CLIENTE_ID, u.QTD FROM r LEFT JOIN u ON r.CLIENTE_ID = u.CLIENTE_ID
"""


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored interaction rows per holder id, NULL as one group."""
    i = load_tables(spark, tables_dir, ["interactions"]).interactions
    return count_operator(i, "holder_id", "n")


COUNT_BY_KEY_SQL = "SELECT holder_id, count(*) AS n FROM interactions GROUP BY holder_id"


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder rows and dependent rows stacked, duplicates kept."""
    t = load_tables(spark, tables_dir, ["holders", "dependents"])
    holders = t.holders.select(F.lit(HOLDER_TYPE).alias("TIPO"), F.col("id").alias("ID"),
                               F.col("name").alias("NOME"))
    dependents = t.dependents.select(F.lit(DEPENDENT_TYPE).alias("TIPO"), F.col("id").alias("ID"),
                                     F.col("name").alias("NOME"))
    return union_operator(holders, dependents)


UNION_ALL_SQL = """
SELECT 'TITULAR' AS TIPO, id AS ID, name AS NOME FROM holders
UNION ALL
SELECT 'DEPENDENTE', id, name FROM dependents
"""
