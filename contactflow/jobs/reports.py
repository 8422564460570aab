"""Report and validation jobs over the contact list and its inputs.

Beside each job with an exact answer is DuckDB SQL over the same tables.
Approximate reports have none; they are checked against exact counts with
their error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.jobs.contacts import CONTACT_LIST_SQL, NORMALIZE_CONTACTS_SQL
from contactflow.jobs.relational import PHONE_BLOCKLIST_SQL
from contactflow.jobs.scalar import USAGE_BY_HOLDER_SQL
from contactflow.plans import contacts as plan
from contactflow.plans import quality, reports
from contactflow.plans.households import linked_groups
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES
from contactflow.sources.tables import load_tables

ELIGIBLE_WITH_PLAN_SQL = """
SELECT c.*, p.name AS PLANO FROM holders c LEFT JOIN plans p ON c.plan_id = p.id
WHERE c.status_id = 3 AND c.payment_method_id IN (13, 14)
  AND c.plan_id NOT IN (10, 19, 20) AND c.age >= 18
"""


def _contacts(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return plan.contact_list(load_tables(spark, tables_dir), DEFAULT_RULES, as_of)


def _members(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return plan.listed_members(load_tables(spark, tables_dir, ["holders", "dependents"]), DEFAULT_RULES, as_of)


def _holders(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return plan.listed_holders(load_tables(spark, tables_dir, ["holders"]), DEFAULT_RULES, as_of)


def non_user_contacts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The campaign list: listed members whose household never used the service."""
    return reports.non_user_contacts(_contacts(spark, tables_dir, as_of))


NON_USER_CONTACTS_SQL = f"""
SELECT TIPO, ID, NOME, TELEFONE, EMAIL, CIDADE, PLANO, FAIXA_ETARIA FROM ({CONTACT_LIST_SQL})
WHERE USO = 'N.USOU'
"""


def contacts_by_city(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listed members per cleaned city and usage flag."""
    return reports.contacts_by_city(_contacts(spark, tables_dir, as_of))


CONTACTS_BY_CITY_SQL = f"""
SELECT CIDADE, USO, count(*) AS members FROM ({CONTACT_LIST_SQL}) GROUP BY CIDADE, USO
"""


def age_band_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listed members per member type and age band."""
    return reports.age_band_summary(_members(spark, tables_dir, as_of))


AGE_BAND_SUMMARY_SQL = f"""
SELECT TIPO, FAIXA_ETARIA, count(*) AS members FROM ({CONTACT_LIST_SQL}) GROUP BY TIPO, FAIXA_ETARIA
"""


def tenure_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listed holders per tenure label."""
    return reports.tenure_summary(_holders(spark, tables_dir, as_of))


TENURE_SUMMARY_SQL = f"""
SELECT TEMPO_DE_CASA, count(*) AS holders FROM ({CONTACT_LIST_SQL})
WHERE TIPO = 'TITULAR' GROUP BY TEMPO_DE_CASA
"""


def price_by_payment_method(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue of listed holders per payment method."""
    t = load_tables(spark, tables_dir, ["holders", "payment_methods", "plans"])
    return reports.price_by_payment_method(plan.priced_holders(t, DEFAULT_RULES, as_of))


PRICE_BY_PAYMENT_METHOD_SQL = f"""
SELECT FORMA_PAGAMENTO, count(*) AS holders, count(DESCONTO_VALOR) AS priced,
       CAST(sum(DESCONTO_VALOR) AS DECIMAL(20, 2)) AS total,
       CASE WHEN count(DESCONTO_VALOR) > 0
            THEN CAST(sum(DESCONTO_VALOR) AS DOUBLE) / count(DESCONTO_VALOR) END AS mean
FROM ({CONTACT_LIST_SQL}) WHERE TIPO = 'TITULAR' GROUP BY FORMA_PAGAMENTO
"""


def household_tenure_cohorts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listed holders per plan-start year and tenure label."""
    return reports.household_tenure_cohorts(_holders(spark, tables_dir, as_of))


HOUSEHOLD_TENURE_COHORTS_SQL = f"""
SELECT year(DATA_INICIO_PLANO) AS start_year, TEMPO_DE_CASA, count(*) AS holders
FROM ({CONTACT_LIST_SQL}) WHERE TIPO = 'TITULAR' GROUP BY 1, 2
"""


def shared_phones(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned phones on two or more listed rows."""
    return reports.shared_phones(_members(spark, tables_dir, as_of))


SHARED_PHONES_SQL = f"""
SELECT TELEFONE, count(*) AS members FROM ({CONTACT_LIST_SQL}) GROUP BY TELEFONE HAVING count(*) >= 2
"""


def usage_rate_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of eligible households with qualifying usage, per plan."""
    t = load_tables(spark, tables_dir, ["holders", "plans", "interactions", "subjects"])
    usage = plan.usage_by_holder(t.interactions, t.subjects, DEFAULT_RULES)
    return reports.usage_rate_by_plan(t, usage, DEFAULT_RULES)


USAGE_RATE_BY_PLAN_SQL = f"""
WITH e AS ({ELIGIBLE_WITH_PLAN_SQL}), u AS ({USAGE_BY_HOLDER_SQL})
SELECT e.PLANO, count(*) AS holders, count(u.QTD) AS used,
       CAST(count(u.QTD) AS DOUBLE) / count(*) AS share
FROM e LEFT JOIN u ON u.CLIENTE_ID = e.id GROUP BY e.PLANO
"""


def approx_tenure_quantiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of eligible holders' tenure days per plan."""
    t = load_tables(spark, tables_dir, ["holders", "plans"])
    return reports.approx_tenure_quantiles(t, DEFAULT_RULES, as_of)


def subject_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying interactions per subject."""
    t = load_tables(spark, tables_dir, ["interactions", "subjects"])
    return reports.subject_usage(t.interactions, t.subjects, DEFAULT_RULES)


SUBJECT_USAGE_SQL = """
SELECT i.subject_id, s.name AS subject_name, count(*) AS interactions
FROM interactions i JOIN subjects s ON i.subject_id = s.id
WHERE i.subject_id IN (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27,
                       28, 29, 30, 33, 34, 36, 39, 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64,
                       65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97)
GROUP BY i.subject_id, s.name
"""


def heaviest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 households with the most qualifying interactions."""
    t = load_tables(spark, tables_dir, ["interactions", "subjects"])
    return reports.heaviest_users(plan.usage_by_holder(t.interactions, t.subjects, DEFAULT_RULES), 100)


HEAVIEST_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY QTD DESC, CLIENTE_ID) AS INTEGER) AS rnk, CLIENTE_ID, QTD
FROM ({USAGE_BY_HOLDER_SQL}) WHERE CLIENTE_ID IS NOT NULL
ORDER BY QTD DESC, CLIENTE_ID LIMIT 100
"""


def approx_used_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct households with qualifying usage."""
    t = load_tables(spark, tables_dir, ["interactions", "subjects"])
    return reports.approx_used_households(
        plan.qualifying_interactions(t.interactions, t.subjects, DEFAULT_RULES))


def eligibility_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders left after each eligibility rule."""
    return quality.eligibility_funnel(load_tables(spark, tables_dir, ["holders"]).holders, DEFAULT_RULES)


ELIGIBILITY_FUNNEL_SQL = """
SELECT 1 AS step_no, 'all' AS step, count(*) AS holders FROM holders
UNION ALL SELECT 2, 'status', count(*) FROM holders WHERE status_id = 3
UNION ALL SELECT 3, 'payment_method', count(*) FROM holders
  WHERE status_id = 3 AND payment_method_id IN (13, 14)
UNION ALL SELECT 4, 'plan', count(*) FROM holders
  WHERE status_id = 3 AND payment_method_id IN (13, 14) AND plan_id NOT IN (10, 19, 20)
UNION ALL SELECT 5, 'age', count(*) FROM holders
  WHERE status_id = 3 AND payment_method_id IN (13, 14) AND plan_id NOT IN (10, 19, 20) AND age >= 18
"""


def orphan_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependents whose holder is missing."""
    t = load_tables(spark, tables_dir, ["holders", "dependents"])
    return quality.orphan_dependents(t.dependents, t.holders)


ORPHAN_DEPENDENTS_SQL = """
SELECT d.id, d.holder_id, d.name FROM dependents d
WHERE d.holder_id IS NULL OR NOT EXISTS (SELECT 1 FROM holders h WHERE h.id = d.holder_id)
"""


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders pointing to an address, status, payment method or plan that does not exist."""
    t = load_tables(spark, tables_dir, ["holders", "addresses", "statuses", "payment_methods", "plans"])
    return quality.dangling_references(t)


DANGLING_REFERENCES_SQL = """
SELECT 'address' AS reference,
       count(*) FILTER (WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM addresses)) AS missing,
       count(*) FILTER (WHERE address_id IS NULL) AS nulls FROM holders
UNION ALL
SELECT 'status',
       count(*) FILTER (WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM statuses)),
       count(*) FILTER (WHERE status_id IS NULL) FROM holders
UNION ALL
SELECT 'payment_method',
       count(*) FILTER (WHERE payment_method_id IS NOT NULL
                        AND payment_method_id NOT IN (SELECT id FROM payment_methods)),
       count(*) FILTER (WHERE payment_method_id IS NULL) FROM holders
UNION ALL
SELECT 'plan',
       count(*) FILTER (WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT id FROM plans)),
       count(*) FILTER (WHERE plan_id IS NULL) FROM holders
"""


def redelivered_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversation ids stored more than once."""
    return quality.redelivered_interactions(load_tables(spark, tables_dir, ["interactions"]).interactions)


REDELIVERED_INTERACTIONS_SQL = """
SELECT id, count(*) AS copies FROM interactions GROUP BY id HAVING count(*) > 1
"""


def channel_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying conversations and distinct households per normalized service channel."""
    t = load_tables(spark, tables_dir, ["interactions", "subjects"])
    return reports.channel_usage(plan.qualifying_interactions(t.interactions, t.subjects, DEFAULT_RULES))


CHANNEL_USAGE_SQL = """
SELECT upper(trim(i.channel, ' ')) AS channel, count(*) AS interactions,
       count(DISTINCT i.holder_id) AS households
FROM interactions i JOIN subjects s ON i.subject_id = s.id
WHERE i.subject_id IN (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27,
                       28, 29, 30, 33, 34, 36, 39, 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64,
                       65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97)
GROUP BY 1
"""


def duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependents registered more than once under different ids, reported, never merged."""
    return quality.duplicate_people(load_tables(spark, tables_dir, ["dependents"]).dependents)


DUPLICATE_PEOPLE_SQL = """
WITH g AS (
    SELECT holder_id, name, tax_id, birth_date, count(*) AS copies, min(id) AS first_id
    FROM dependents GROUP BY holder_id, name, tax_id, birth_date HAVING count(*) > 1
)
SELECT d.id, d.holder_id, d.name, d.tax_id, d.birth_date, g.first_id, g.copies
FROM dependents d JOIN g
  ON d.holder_id IS NOT DISTINCT FROM g.holder_id AND d.name IS NOT DISTINCT FROM g.name
 AND d.tax_id IS NOT DISTINCT FROM g.tax_id AND d.birth_date IS NOT DISTINCT FROM g.birth_date
"""


def phone_linked_households(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listed households grouped through chains of shared cleaned phones."""
    listed = _members(spark, tables_dir, as_of).select("CLIENTE_ID", "TELEFONE_LIMPO")
    return linked_groups(listed, "CLIENTE_ID", "TELEFONE_LIMPO")


# DuckDB form of the grouping, by recursive reachability over shared phones.
PHONE_LINKED_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE listed AS (
    SELECT DISTINCT CLIENTE_ID, TELEFONE_LIMPO AS phone FROM ({NORMALIZE_CONTACTS_SQL})
    WHERE TELEFONE_LIMPO IS NOT NULL AND TELEFONE_LIMPO NOT IN {PHONE_BLOCKLIST_SQL}
),
links AS (
    SELECT DISTINCT a.CLIENTE_ID AS src, b.CLIENTE_ID AS dst
    FROM listed a JOIN listed b ON a.phone = b.phone
),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
groups AS (SELECT src AS CLIENTE_ID, min(dst) AS group_id FROM reach GROUP BY src)
SELECT g.CLIENTE_ID, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS group_size
FROM groups g
"""



def usage_recency(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per listed household, the day of its last qualifying conversation and the days since it."""
    t = load_tables(spark, tables_dir, ["holders", "dependents", "interactions", "subjects"])
    qualifying = plan.qualifying_interactions(t.interactions, t.subjects, DEFAULT_RULES)
    return reports.usage_recency(plan.listed_members(t, DEFAULT_RULES, as_of), qualifying, as_of)


USAGE_RECENCY_SQL = f"""
WITH used AS (
    SELECT i.holder_id, max(i.opened_at) FILTER (WHERE i.opened_at < TIMESTAMP '2025-03-01 00:00:00') AS last_opened
    FROM interactions i JOIN subjects s ON i.subject_id = s.id
    WHERE i.subject_id IN (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27,
                           28, 29, 30, 33, 34, 36, 39, 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64,
                           65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97)
    GROUP BY i.holder_id
),
owners AS (SELECT id AS dependent_id, holder_id AS owner_id FROM dependents),
listed AS (
    SELECT CASE WHEN c.TIPO = 'TITULAR' THEN c.ID ELSE o.owner_id END AS CLIENTE_ID, c.USO
    FROM ({CONTACT_LIST_SQL}) c LEFT JOIN owners o ON c.TIPO = 'DEPENDENTE' AND o.dependent_id = c.ID
)
SELECT l.CLIENTE_ID, count(*) AS members, min(l.USO) AS USO, CAST(min(u.last_opened) AS DATE) AS last_conversation,
       CAST(datediff('day', CAST(min(u.last_opened) AS DATE), DATE '2025-02-28') AS INTEGER) AS days_since
FROM listed l LEFT JOIN used u ON l.CLIENTE_ID = u.holder_id
GROUP BY l.CLIENTE_ID
"""
