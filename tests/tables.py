"""Small made-up input tables for scenario tests.

Every person, phone and tax id here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from contactflow.schemas import INPUT_TABLES
from contactflow.sources.tables import Tables

D = Decimal


def holder(id, age=40, status=3, method=14, plan=1, phone=None, address=None, plan_start=dt.date(2024, 1, 1),
           birth=dt.date(1985, 5, 5), name=None, gender="F", booklet=None, card=None, contract=None):
    return (id, plan_start, birth, age, name or f"Holder {id}", gender,
            phone if phone is not None else f"(51) 9{id:04d}-0000", f"{id:011d}", f"h{id}@example.com",
            booklet, card, contract, address if address is not None else id, status, method, plan)


def dependent(id, holder_id, birth=dt.date(2020, 1, 1), phone=None, name=None):
    return (id, holder_id, birth, name or f"Dependent {id}",
            phone if phone is not None else f"(51) 8{id:04d}-0000", None, None)


def interaction(id, holder_id, subject_id, when=dt.datetime(2024, 1, 1, 10, 0)):
    return (id, holder_id, subject_id, when, when, "WHATSAPP", None)


def make_tables(spark, holders=(), dependents=(), addresses=None, interactions=(),
                plans=None, statuses=None, methods=None, subjects=None) -> Tables:
    """Tables from row tuples in declared column order; lookups get defaults."""
    if addresses is None:
        addresses = [(h[0], f"Rua {h[0]}", "90000-000", "Centro", "Porto Alegre", "RS") for h in holders]
    if plans is None:
        plans = [(1, "PLANO A", D("100.00"), D("90.00")), (2, "PLANO B", None, D("80.00")),
                 (10, "PLANO X", D("1.00"), D("1.00"))]
    if statuses is None:
        statuses = [(3, "ATIVO"), (1, "PENDENTE")]
    if methods is None:
        methods = [(13, "CARTÃO DE CRÉDITO"), (14, "CARNÊ"), (12, "DÉBITO EM CONTA")]
    if subjects is None:
        subjects = [(s, f"Assunto {s}") for s in range(1, 111) if s != 97]
    rows = {"holders": holders, "dependents": dependents, "addresses": addresses,
            "statuses": statuses, "payment_methods": methods, "plans": plans,
            "interactions": interactions, "subjects": subjects}
    return Tables(**{name: spark.createDataFrame(list(rows[name]), schema)
                     for name, schema in INPUT_TABLES.items()})
