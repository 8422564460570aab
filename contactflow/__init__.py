"""contactflow: household contact lists built as Spark DataFrame jobs.

From tables of plan holders, dependents, addresses, plans and service
interactions, the library selects eligible households, cleans phones and
addresses, derives age bands, tenure, effective price and a usage flag,
formats the result with Brazilian date and money conventions and publishes
it as a full-refresh snapshot.
"""

from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES, ContactRules

__all__ = ["DEFAULT_AS_OF", "DEFAULT_RULES", "ContactRules"]
