"""Business rules of the household contact list.

Every value the list depends on lives in one immutable object, so a job can
run with other rules without touching the operators. The defaults are the
rules of the published list.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default reference date of the list; jobs use it unless told otherwise, so runs repeat.
DEFAULT_AS_OF = dt.date(2025, 2, 28)

# Conversation subjects that count as using the service (51 ids, in order).
USAGE_SUBJECTS = (
    1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18, 19, 20, 21, 24, 27,
    28, 29, 30, 33, 34, 36, 39, 41, 42, 43, 44, 45, 46, 47, 55, 61, 62, 64,
    65, 66, 71, 77, 78, 81, 82, 84, 87, 90, 94, 96, 97,
)

# Cleaned phone values that are placeholders, not numbers (11 values).
PHONE_BLOCKLIST = (
    "000000000", "0000000000", "00000000000", "51", "51000000",
    "51000000000", "51900000000", "51999988888", "51999999999",
    "99999999999", "",
)

# Published age bands: inclusive lower and upper bound (None = open), label.
AGE_BANDS = (
    (0, 18, "0 a 18"),
    (19, 34, "19 a 34"),
    (35, 55, "35 a 55"),
    (56, 75, "56 a 75"),
    (76, None, "75+"),
)
INVALID_AGE_LABEL = "Idade inválida"

# Holder status of households in arrears (INADIMPLENTE), for collections lists.
DELINQUENT_STATUS = 5

# Published row types and usage labels.
HOLDER_TYPE = "TITULAR"
DEPENDENT_TYPE = "DEPENDENTE"
USED_LABEL = "USOU"
NOT_USED_LABEL = "N.USOU"


@dataclass(frozen=True)
class ContactRules:
    """Eligibility, usage and formatting rules of one contact-list run."""

    active_status: int = 3
    card_method: int = 13
    booklet_method: int = 14
    excluded_plans: tuple[int, ...] = (10, 19, 20)
    min_holder_age: int = 18
    usage_subjects: tuple[int, ...] = USAGE_SUBJECTS
    phone_blocklist: tuple[str, ...] = PHONE_BLOCKLIST
    age_bands: tuple = AGE_BANDS
    invalid_age_label: str = INVALID_AGE_LABEL
    default_contract_type: str = "Contrato digital"
    date_columns: tuple[str, ...] = ("DATA_INICIO_PLANO", "DATA_NASCIMENTO")
    money_columns: tuple[str, ...] = ("DESCONTO_VALOR",)
    date_pattern: str = "dd/MM/yyyy"

    @property
    def payment_methods(self) -> tuple[int, int]:
        """Payment methods a listed holder may use."""
        return (self.card_method, self.booklet_method)


DEFAULT_RULES = ContactRules()
