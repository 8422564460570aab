"""Declared schemas of the eight input tables and of the published list."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

HOLDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("plan_start", T.DateType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("discounted_booklet", MONEY),
    T.StructField("discounted_card", MONEY),
    T.StructField("contract_type", T.StringType()),
    T.StructField("address_id", T.LongType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("payment_method_id", T.IntegerType()),
    T.StructField("plan_id", T.IntegerType()),
])

DEPENDENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("mobile_phone", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("email", T.StringType()),
])

ADDRESSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("street", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

INTERACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("subject_id", T.IntegerType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("note", T.StringType()),
])

STATUSES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

PAYMENT_METHODS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

PLANS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("fee_booklet", MONEY),
    T.StructField("fee_card", MONEY),
])

SUBJECTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

# Monthly instalments billed to holders; read only by the billing jobs.
PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("holder_id", T.LongType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
])

# Input tables of the contact list, in the order every job lists them.
INPUT_TABLES = {
    "holders": HOLDERS,
    "dependents": DEPENDENTS,
    "addresses": ADDRESSES,
    "statuses": STATUSES,
    "payment_methods": PAYMENT_METHODS,
    "plans": PLANS,
    "interactions": INTERACTIONS,
    "subjects": SUBJECTS,
}

# Published header of the contact list, in output order.
CONTACT_LIST_COLUMNS = (
    "TIPO", "ID", "DATA_INICIO_PLANO", "DATA_NASCIMENTO", "IDADE",
    "FAIXA_ETARIA", "NOME", "GENERO", "TELEFONE", "CPF", "EMAIL", "CEP",
    "BAIRRO", "CIDADE", "STATUS", "FORMA_PAGAMENTO", "PLANO",
    "TEMPO_DE_CASA", "DESCONTO_VALOR", "TIPO_CONTRATO", "USO",
)

# The 23 columns every roster member carries before normalization.
ROSTER_COLUMNS = (
    "TIPO", "ID", "CLIENTE_ID", "DATA_INICIO_PLANO", "DATA_NASCIMENTO",
    "IDADE", "NOME", "GENERO", "TELEFONE_RAW", "CPF", "EMAIL", "CEP",
    "BAIRRO", "CIDADE", "STATUS", "FORMA_PAGAMENTO", "PLANO",
    "FORMA_PAGAMENTO_ID", "MENSALIDADE_CARNE", "MENSALIDADE_CARTAO_CREDITO",
    "VALOR_DESCONTO_CARNE", "VALOR_DESCONTO_CARTAO_CREDITO", "TIPO_CONTRATO",
)

# Columns normalization appends to the roster.
NORMALIZED_COLUMNS = (
    "TELEFONE_LIMPO", "DIAS_CASA", "CEP_TRATADO", "BAIRRO_TRATADO",
    "CIDADE_TRATADA",
)
