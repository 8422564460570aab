"""Jobs that plan phone and letter campaigns, measure them, and check billing.

Beside each job is DuckDB SQL over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contactflow.jobs.contacts import MEMBER_ROSTER_SQL
from contactflow.jobs.relational import PHONE_BLOCKLIST_SQL
from contactflow.plans import billing, campaigns, phones
from contactflow.plans import contacts as plan
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES
from contactflow.schemas import PAYMENTS
from contactflow.sources.tables import load_tables, read_table, table_path

# First day of the campaign that campaign_response measures unless told otherwise.
CAMPAIGN_DAY = dt.date(2025, 1, 3)

ELIGIBLE_SQL = """
SELECT * FROM holders WHERE status_id = 3 AND payment_method_id IN (13, 14) AND plan_id NOT IN (10, 19, 20) AND age >= 18
"""

QUALIFYING_SQL = """
SELECT i.holder_id, i.opened_at FROM interactions i SEMI JOIN subjects s ON i.subject_id = s.id
WHERE i.subject_id IN (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27,
                       28, 29, 30, 33, 34, 36, 39, 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64,
                       65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97)
"""

LISTED_SQL = f"SELECT * FROM ({MEMBER_ROSTER_SQL}) WHERE translate(TELEFONE_RAW, ' ()-', '') NOT IN {PHONE_BLOCKLIST_SQL}"

# Every '/'-separated part of every roster phone, judged by its digits.
PHONE_PARTS_SQL = f"""
SELECT *, CASE WHEN d IS NULL OR d = '' THEN 'missing' WHEN d IN {PHONE_BLOCKLIST_SQL} OR n IN {PHONE_BLOCKLIST_SQL} THEN 'placeholder'
               WHEN length(n) NOT IN (10, 11) THEN 'invalid' END AS fault
FROM (SELECT *, CASE WHEN length(d) IN (12, 13) AND d LIKE '55%' THEN d[3:] ELSE d END AS n
      FROM (SELECT TIPO, ID, CLIENTE_ID, NOME, TELEFONE_RAW, part, regexp_replace(cells[part], '[^0-9]', '', 'g') AS d
            FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS part
                  FROM (SELECT *, ifnull(string_split(TELEFONE_RAW, '/'), [NULL]) AS cells FROM ({MEMBER_ROSTER_SQL})))))
"""


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "payments"), PAYMENTS, "payments")


def message_recipients(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every number on the contact list once, in international form, with the one person to address."""
    t = load_tables(spark, tables_dir, ["holders", "dependents"])
    return phones.message_recipients(plan.listed_members(t, DEFAULT_RULES, as_of))


MESSAGE_RECIPIENTS_SQL = f"""
WITH numbers AS (SELECT DISTINCT '55' || n AS NUMERO, TIPO, ID, CLIENTE_ID, NOME FROM ({PHONE_PARTS_SQL})
                 WHERE fault IS NULL AND translate(TELEFONE_RAW, ' ()-', '') NOT IN {PHONE_BLOCKLIST_SQL})
SELECT NUMERO, TIPO, ID, CLIENTE_ID, NOME, count(*) OVER same AS members, households
FROM numbers JOIN (SELECT NUMERO, count(DISTINCT CLIENTE_ID) AS households FROM numbers GROUP BY NUMERO) USING (NUMERO)
WINDOW same AS (PARTITION BY NUMERO)
QUALIFY row_number() OVER (PARTITION BY NUMERO ORDER BY TIPO DESC, ID) = 1
"""


def members_without_number(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listed members left out of message_recipients: their cell holds no number to dial."""
    t = load_tables(spark, tables_dir, ["holders", "dependents"])
    return phones.members_without_number(plan.listed_members(t, DEFAULT_RULES, as_of))


MEMBERS_WITHOUT_NUMBER_SQL = f"""
SELECT TIPO, ID, CLIENTE_ID, NOME, translate(TELEFONE_RAW, ' ()-', '') AS TELEFONE FROM ({LISTED_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM ({PHONE_PARTS_SQL}) p WHERE p.TIPO = m.TIPO AND p.ID = m.ID AND p.fault IS NULL)
"""


def household_phone_quality(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per eligible household its best phone and why each other one wasn't chosen, to plan clean-up calls."""
    t = load_tables(spark, tables_dir, ["holders", "dependents"])
    return phones.household_phone_quality(plan.roster_persons(t, DEFAULT_RULES, as_of))


HOUSEHOLD_PHONE_QUALITY_SQL = f"""
WITH parts AS (SELECT *, row_number() OVER (PARTITION BY CLIENTE_ID ORDER BY TIPO DESC, ID, part) AS place FROM ({PHONE_PARTS_SQL})),
best AS (SELECT CLIENTE_ID, place, '55' || n AS NUMERO, TIPO, ID FROM parts WHERE fault IS NULL
         QUALIFY row_number() OVER (PARTITION BY CLIENTE_ID ORDER BY place) = 1)
SELECT p.CLIENTE_ID, any_value(b.NUMERO) AS NUMERO, any_value(b.TIPO) AS TIPO, any_value(b.ID) AS ID,
       ifnull(list((p.TIPO, p.ID, p.part, ifnull(p.fault, if('55' || p.n = b.NUMERO, 'repeated', 'spare'))) ORDER BY p.place)
              FILTER (WHERE b.place IS NULL OR p.place <> b.place), []) AS others
FROM parts p LEFT JOIN best b USING (CLIENTE_ID) GROUP BY p.CLIENTE_ID
"""


def unreachable_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible households that no phone on the contact list reaches, with the address and email to write to."""
    t = load_tables(spark, tables_dir, ["holders", "dependents", "addresses"])
    return campaigns.unreachable_households(t.holders, t.dependents, t.addresses)


UNREACHABLE_HOUSEHOLDS_SQL = f"""
SELECT h.id AS CLIENTE_ID, h.name AS NOME, h.email AS EMAIL, a.street, trim(replace(a.postal_code, chr(9), ''), ' ') AS CEP,
       upper(trim(replace(a.district, chr(9), ''), ' ')) AS BAIRRO, upper(trim(replace(a.city, chr(9), ''), ' ')) AS CIDADE, a.state
FROM ({ELIGIBLE_SQL}) h LEFT JOIN addresses a ON a.id = h.address_id
WHERE h.id NOT IN (SELECT CLIENTE_ID FROM ({LISTED_SQL}))
"""


def usage_movement_by_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Households that used the service per month: new, retained, returned and lapsed, months without any included."""
    t = load_tables(spark, tables_dir, ["interactions", "subjects"])
    return campaigns.usage_movement_by_month(plan.qualifying_interactions(t.interactions, t.subjects), as_of)


USAGE_MOVEMENT_BY_MONTH_SQL = f"""
WITH active AS (SELECT DISTINCT holder_id, CAST(date_trunc('month', opened_at) AS DATE) AS month FROM ({QUALIFYING_SQL})
                WHERE holder_id IS NOT NULL AND opened_at < TIMESTAMP '2025-03-01 00:00:00'),
firsts AS (SELECT holder_id, min(month) AS first FROM active GROUP BY holder_id),
calendar AS (SELECT CAST(unnest(generate_series(min(month), DATE '2025-02-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM active)
SELECT c.month, count(a.holder_id) AS active, count(*) FILTER (WHERE f.first = c.month) AS first_time, count(p.holder_id) AS retained,
       count(*) FILTER (WHERE f.first < c.month AND p.holder_id IS NULL) AS returned,
       (SELECT count(*) FROM active q WHERE q.month = c.month - INTERVAL 1 MONTH) - count(p.holder_id) AS lapsed
FROM calendar c LEFT JOIN active a ON a.month = c.month LEFT JOIN firsts f ON f.holder_id = a.holder_id
LEFT JOIN active p ON p.holder_id = a.holder_id AND p.month = c.month - INTERVAL 1 MONTH
GROUP BY c.month
"""


def campaign_response(spark: SparkSession, tables_dir: str, campaign_day=CAMPAIGN_DAY, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Households that had never used the service and began to after a campaign, by week and audience."""
    t = load_tables(spark, tables_dir, ["holders", "dependents", "interactions", "subjects"])
    qualifying = plan.qualifying_interactions(t.interactions, t.subjects)
    return campaigns.campaign_response(t.holders, t.dependents, qualifying, campaign_day, as_of)


CAMPAIGN_RESPONSE_SQL = f"""
WITH began AS (SELECT holder_id, CAST(min(opened_at) AS DATE) AS day FROM ({QUALIFYING_SQL}) GROUP BY holder_id),
silent AS (SELECT h.id, if(h.id IN (SELECT CLIENTE_ID FROM ({LISTED_SQL})), 'listed', 'unlisted') AS audience, b.day
           FROM ({ELIGIBLE_SQL}) h LEFT JOIN began b ON b.holder_id = h.id WHERE b.day IS NULL OR b.day > DATE '2025-01-03'),
grid AS (SELECT * FROM (VALUES ('listed'), ('unlisted')) a(audience), range(1, 9) w(week)),
counted AS (SELECT audience, CAST(week AS INTEGER) AS week, count(s.id) AS households,
                   count(*) FILTER (WHERE s.day > DATE '2025-01-03' + CAST(7 * (week - 1) AS INTEGER)
                                      AND s.day <= DATE '2025-01-03' + CAST(7 * week AS INTEGER)) AS started
            FROM grid LEFT JOIN silent s USING (audience) GROUP BY audience, week)
SELECT *, CAST(sum(started) OVER (PARTITION BY audience ORDER BY week) AS DOUBLE) / nullif(households, 0) AS share FROM counted
"""


def overdue_households(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Collections list: households with overdue instalments, how many, how much and for how long, and the holder's phone."""
    return billing.overdue_households(load_tables(spark, tables_dir, ["holders"]).holders, _payments(spark, tables_dir), as_of=as_of)


OVERDUE_HOUSEHOLDS_SQL = f"""
SELECT h.id AS CLIENTE_ID, any_value(h.name) AS NOME,
       any_value(CASE WHEN translate(h.phone, ' ()-', '') NOT IN {PHONE_BLOCKLIST_SQL} THEN translate(h.phone, ' ()-', '') END) AS TELEFONE,
       count(*) AS instalments, CAST(sum(p.amount) AS DECIMAL(20, 2)) AS amount_due, min(p.due_date) AS oldest_due,
       CAST(DATE '2025-02-28' - min(p.due_date) AS INTEGER) AS days_overdue
FROM payments p JOIN holders h ON h.id = p.holder_id
WHERE p.due_date < DATE '2025-02-28' AND p.amount > 0 AND (p.paid_at IS NULL OR CAST(p.paid_at AS DATE) > DATE '2025-02-28')
GROUP BY h.id
"""


def billing_differences(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Eligible households whose latest instalment isn't their published monthly price, or that aren't billed at all."""
    t = load_tables(spark, tables_dir, ["holders", "plans"])
    return billing.billing_differences(t.holders, t.plans, _payments(spark, tables_dir), as_of=as_of)


BILLING_DIFFERENCES_SQL = f"""
WITH latest AS (SELECT holder_id, due_date, amount FROM payments WHERE amount > 0 AND due_date <= DATE '2025-02-28'
                QUALIFY row_number() OVER (PARTITION BY holder_id ORDER BY due_date DESC, id DESC) = 1),
priced AS (SELECT h.id, ifnull(nullif(if(h.payment_method_id = 14, h.discounted_booklet, h.discounted_card), 0),
                               if(h.payment_method_id = 14, p.fee_booklet, p.fee_card)) AS price
           FROM ({ELIGIBLE_SQL}) h LEFT JOIN plans p ON p.id = h.plan_id)
SELECT e.id AS CLIENTE_ID, e.price, l.due_date, l.amount AS billed, l.amount - e.price AS difference
FROM priced e LEFT JOIN latest l ON l.holder_id = e.id WHERE (e.price = l.amount) IS NOT TRUE
"""
