"""Jobs that apply one column function to an input table.

Each job reads its tables from a folder of Parquet tables and returns the
lazy result. Beside each job is SQL for DuckDB over the same tables (views
named after the tables) stating the same result, used as an independent
check of the Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow import functions as fn
from contactflow.operators import left_lookup, union_all
from contactflow.plans.contacts import usage_by_holder
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEPENDENT_TYPE, HOLDER_TYPE
from contactflow.sources.tables import load_tables


def clean_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's phone with spaces, parentheses and hyphens removed."""
    t = load_tables(spark, tables_dir, ["holders", "dependents"])
    holders = t.holders.select(F.lit(HOLDER_TYPE).alias("TIPO"), F.col("id").alias("ID"),
                               F.col("phone").alias("TELEFONE_RAW"))
    dependents = t.dependents.select(F.lit(DEPENDENT_TYPE).alias("TIPO"), F.col("id").alias("ID"),
                                     F.col("mobile_phone").alias("TELEFONE_RAW"))
    people = union_all(holders, dependents)
    return people.withColumn("TELEFONE", fn.clean_phone("TELEFONE_RAW"))


CLEAN_PHONE_SQL = """
SELECT 'TITULAR' AS TIPO, id AS ID, phone AS TELEFONE_RAW,
       translate(phone, ' ()-', '') AS TELEFONE
FROM holders
UNION ALL
SELECT 'DEPENDENTE', id, mobile_phone, translate(mobile_phone, ' ()-', '')
FROM dependents
"""


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal code, district and city with tabs deleted and spaces trimmed."""
    a = load_tables(spark, tables_dir, ["addresses"]).addresses
    return a.select("id", fn.clean_text("postal_code").alias("CEP"),
                    fn.clean_text("district").alias("BAIRRO"),
                    fn.clean_text("city").alias("CIDADE"))


CLEAN_TEXT_SQL = """
SELECT id,
       trim(replace(postal_code, chr(9), ''), ' ') AS CEP,
       trim(replace(district, chr(9), ''), ' ') AS BAIRRO,
       trim(replace(city, chr(9), ''), ' ') AS CIDADE
FROM addresses
"""


def upper_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned district and city, upper-cased with accents kept."""
    a = load_tables(spark, tables_dir, ["addresses"]).addresses
    return a.select("id", fn.clean_upper_text("district").alias("BAIRRO"),
                    fn.clean_upper_text("city").alias("CIDADE"))


UPPER_TEXT_SQL = """
SELECT id,
       upper(trim(replace(district, chr(9), ''), ' ')) AS BAIRRO,
       upper(trim(replace(city, chr(9), ''), ' ')) AS CIDADE
FROM addresses
"""


def concat_label(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure days joined with the unit ' Dias'; a NULL count gives ' Dias'."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.concat_label(fn.tenure_days("plan_start", as_of), " Dias").alias("label"))


CONCAT_LABEL_SQL = """
SELECT id,
       coalesce(CAST(datediff('day', plan_start, DATE '2025-02-28') AS VARCHAR), '') || ' Dias' AS label
FROM holders
"""


def format_integer(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure days written with '.' between thousands."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.format_integer(fn.tenure_days("plan_start", as_of)).alias("DIAS_TEXTO"))


FORMAT_INTEGER_SQL = """
SELECT id,
       replace(format('{:,}', CAST(datediff('day', plan_start, DATE '2025-02-28') AS BIGINT)), ',', '.') AS DIAS_TEXTO
FROM holders
"""


def format_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted prices with two decimals and a decimal comma; NULL gives ''."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.format_money("discounted_booklet").alias("CARNE"),
                    fn.format_money("discounted_card").alias("CARTAO"))


FORMAT_MONEY_SQL = """
SELECT id,
       coalesce(replace(printf('%.2f', CAST(discounted_booklet AS DOUBLE)), '.', ','), '') AS CARNE,
       coalesce(replace(printf('%.2f', CAST(discounted_card AS DOUBLE)), '.', ','), '') AS CARTAO
FROM holders
"""


def year_boundaries(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar-year boundaries from each dependent's birth date to as_of."""
    d = load_tables(spark, tables_dir, ["dependents"]).dependents
    return d.select("id", fn.year_boundaries("birth_date", as_of).cast("int").alias("YEARS"))


YEAR_BOUNDARIES_SQL = """
SELECT id, CAST(year(DATE '2025-02-28') - year(birth_date) AS INTEGER) AS YEARS
FROM dependents
"""


def add_years(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each dependent's birth date moved to its birthday in as_of's year."""
    d = load_tables(spark, tables_dir, ["dependents"]).dependents
    years = fn.year_boundaries("birth_date", as_of)
    return d.select("id", fn.add_years("birth_date", years).alias("BIRTHDAY"))


ADD_YEARS_SQL = """
SELECT id,
       CAST(birth_date + to_years(CAST(year(DATE '2025-02-28') - year(birth_date) AS INTEGER)) AS DATE) AS BIRTHDAY
FROM dependents
"""


def completed_age(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each dependent's age in completed years at as_of."""
    d = load_tables(spark, tables_dir, ["dependents"]).dependents
    return d.select("id", fn.completed_age("birth_date", as_of).alias("IDADE"))


COMPLETED_AGE_SQL = """
SELECT id,
       CAST(year(DATE '2025-02-28') - year(birth_date)
            - CASE WHEN CAST(birth_date + to_years(CAST(year(DATE '2025-02-28') - year(birth_date) AS INTEGER)) AS DATE)
                        > DATE '2025-02-28' THEN 1 ELSE 0 END AS INTEGER) AS IDADE
FROM dependents
"""


def tenure_days(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar days from each holder's plan start to as_of."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.tenure_days("plan_start", as_of).alias("DIAS_CASA"))


TENURE_DAYS_SQL = """
SELECT id, CAST(datediff('day', plan_start, DATE '2025-02-28') AS INTEGER) AS DIAS_CASA
FROM holders
"""


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates of when each conversation was opened and logged."""
    i = load_tables(spark, tables_dir, ["interactions"]).interactions
    return i.select("id", fn.parse_date("opened_at").alias("OPENED_ON"),
                    fn.parse_date("logged_at").alias("LOGGED_ON"))


PARSE_DATE_SQL = """
SELECT id, CAST(opened_at AS DATE) AS OPENED_ON, CAST(logged_at AS DATE) AS LOGGED_ON
FROM interactions
"""


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan start and birth date rendered as dd/MM/yyyy."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.format_date("plan_start").alias("DATA_INICIO_PLANO"),
                    fn.format_date("birth_date").alias("DATA_NASCIMENTO"))


FORMAT_DATE_SQL = """
SELECT id, strftime(plan_start, '%d/%m/%Y') AS DATA_INICIO_PLANO,
       strftime(birth_date, '%d/%m/%Y') AS DATA_NASCIMENTO
FROM holders
"""


def tenure_units(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure in 30-day months rounded up, and those months in years rounded down."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    months = fn.tenure_months(fn.tenure_days("plan_start", as_of))
    return h.select("id", months.alias("MESES"), fn.tenure_years(months).alias("ANOS"))


TENURE_UNITS_SQL = """
WITH d AS (SELECT id, datediff('day', plan_start, DATE '2025-02-28') AS d FROM holders)
SELECT id, CAST(ceil(d / 30.0) AS BIGINT) AS MESES,
       CAST(floor(CAST(ceil(d / 30.0) AS BIGINT) / 12.0) AS BIGINT) AS ANOS
FROM d
"""


def parse_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted prices as floating-point numbers."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.parse_number("discounted_booklet").alias("CARNE"),
                    fn.parse_number("discounted_card").alias("CARTAO"))


PARSE_NUMBER_SQL = """
SELECT id, CAST(discounted_booklet AS DOUBLE) AS CARNE, CAST(discounted_card AS DOUBLE) AS CARTAO
FROM holders
"""


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's stored age and its published age band."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", F.col("age").alias("IDADE"), fn.age_band("age").alias("FAIXA_ETARIA"))


AGE_BAND_SQL = """
SELECT id, age AS IDADE,
       CASE WHEN age BETWEEN 0 AND 18 THEN '0 a 18'
            WHEN age BETWEEN 19 AND 34 THEN '19 a 34'
            WHEN age BETWEEN 35 AND 55 THEN '35 a 55'
            WHEN age BETWEEN 56 AND 75 THEN '56 a 75'
            WHEN age >= 76 THEN '75+'
            ELSE 'Idade inválida' END AS FAIXA_ETARIA
FROM holders
"""

# DuckDB form of the tenure label of a day count column named d.
TENURE_LABEL_EXPR_SQL = """
CASE WHEN d < 2 THEN '1 Dia'
     WHEN d <= 30 THEN CAST(d AS VARCHAR) || ' Dias'
     WHEN CAST(ceil(d / 30.0) AS BIGINT) > 12
       THEN replace(format('{:,}', CAST(floor(CAST(ceil(d / 30.0) AS BIGINT) / 12.0) AS BIGINT)), ',', '.') || ' Anos'
     ELSE coalesce(replace(format('{:,}', CAST(ceil(d / 30.0) AS BIGINT)), ',', '.'), '') || ' Meses'
END
"""


def tenure_label(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each holder's tenure as a day, month or year label."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.tenure_label(fn.tenure_days("plan_start", as_of)).alias("TEMPO_DE_CASA"))


TENURE_LABEL_SQL = f"""
WITH t AS (SELECT id, datediff('day', plan_start, DATE '2025-02-28') AS d FROM holders)
SELECT id, {TENURE_LABEL_EXPR_SQL} AS TEMPO_DE_CASA
FROM t
"""


def _holders_with_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["holders", "plans"])
    return left_lookup(t.holders, t.plans, "plan_id",
                       {"fee_booklet": "fee_booklet", "fee_card": "fee_card"})


def nonzero_or(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booklet discount unless NULL or zero, else the plan's booklet fee."""
    h = _holders_with_fees(spark, tables_dir)
    return h.select("id", fn.nonzero_or("discounted_booklet", "fee_booklet").alias("VALOR"))


NONZERO_OR_SQL = """
SELECT h.id, coalesce(nullif(h.discounted_booklet, 0), p.fee_booklet) AS VALOR
FROM holders h LEFT JOIN plans p ON h.plan_id = p.id
"""


def effective_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's monthly price for their payment method."""
    h = _holders_with_fees(spark, tables_dir)
    r = DEFAULT_RULES
    price = fn.effective_price("payment_method_id", "discounted_booklet", "fee_booklet",
                               "discounted_card", "fee_card", r.booklet_method, r.card_method)
    return h.select("id", price.alias("DESCONTO_VALOR"))


EFFECTIVE_PRICE_SQL = """
SELECT h.id,
       CASE WHEN h.payment_method_id = 14 THEN coalesce(nullif(h.discounted_booklet, 0), p.fee_booklet)
            WHEN h.payment_method_id = 13 THEN coalesce(nullif(h.discounted_card, 0), p.fee_card)
       END AS DESCONTO_VALOR
FROM holders h LEFT JOIN plans p ON h.plan_id = p.id
"""


def default_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract type, 'Contrato digital' when missing."""
    h = load_tables(spark, tables_dir, ["holders"]).holders
    return h.select("id", fn.default_value("contract_type", DEFAULT_RULES.default_contract_type)
                    .alias("TIPO_CONTRATO"))


DEFAULT_VALUE_SQL = """
SELECT id, coalesce(contract_type, 'Contrato digital') AS TIPO_CONTRATO FROM holders
"""


def usage_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each holder's household used the service."""
    t = load_tables(spark, tables_dir, ["holders", "interactions", "subjects"])
    usage = usage_by_holder(t.interactions, t.subjects)
    flagged = t.holders.select(F.col("id").alias("CLIENTE_ID")).join(usage, on="CLIENTE_ID", how="left")
    return flagged.select(F.col("CLIENTE_ID").alias("id"), fn.usage_flag("QTD").alias("USO"))


# DuckDB form of the per-holder qualifying-interaction count.
USAGE_BY_HOLDER_SQL = """
SELECT i.holder_id AS CLIENTE_ID, count(*) AS QTD
FROM interactions i JOIN subjects s ON i.subject_id = s.id
WHERE i.subject_id IN (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27,
                       28, 29, 30, 33, 34, 36, 39, 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64,
                       65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97)
GROUP BY i.holder_id
"""

USAGE_FLAG_SQL = f"""
WITH u AS ({USAGE_BY_HOLDER_SQL})
SELECT h.id, CASE WHEN u.QTD > 0 THEN 'USOU' ELSE 'N.USOU' END AS USO
FROM holders h LEFT JOIN u ON u.CLIENTE_ID = h.id
"""
