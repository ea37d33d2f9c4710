"""Rule lists: payment and counterparty quality rules and AML rules.

A rule is a SQL predicate plus metadata. Rule lists are ordinary parameters
of the operators; the lists below are the defaults. Predicates compile to
native Catalyst expressions, so evaluating a rule list is one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Currencies accepted on payments.
VALID_CURRENCIES = ["EUR", "USD", "GBP", "CHF", "SEK", "DKK", "PLN", "CZK"]

#: Countries treated as high-risk jurisdictions.
HIGH_RISK_COUNTRIES = ["RU", "BY", "IR", "KP", "SY"]

#: Counterparty risk tiers accepted as valid (exact text).
VALID_RISK_TIERS = ["LOW", "MEDIUM", "HIGH"]


@dataclass(frozen=True)
class QualityRule:
    """A check that must hold; ``reason`` labels rows where it is FALSE."""

    name: str
    must_hold: str
    severity: str
    reason: str

    def condition(self) -> Column:
        return F.expr(self.must_hold)


@dataclass(frozen=True)
class AmlRule:
    """An AML rule: rows where ``matches`` is TRUE get ``flag`` and ``score``."""

    flag: str
    matches: str
    score: float
    description: str
    legal_basis: str

    def condition(self) -> Column:
        return F.expr(self.matches)


def _in_list(column: str, values: list[str]) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


# Payment quality rules, in evaluation order. ``booked_at_not_future`` compares
# with the job's reference time, bound through the ``as_of`` placeholder.
PAYMENT_QUALITY_RULES = [
    QualityRule("payment_id_not_null", "payment_id IS NOT NULL", "CRITICAL", "Missing payment_id"),
    QualityRule("amount_positive", "amount > 0", "CRITICAL", "Non-positive payment amount"),
    QualityRule("currency_valid", _in_list("currency", VALID_CURRENCIES), "HIGH",
                "Unrecognised currency code"),
    QualityRule("debtor_iban_not_null", "debtor_iban IS NOT NULL", "HIGH",
                "Missing debtor IBAN — PII gap"),
    QualityRule("booked_at_not_future", "booked_at <= {as_of}", "MEDIUM",
                "booked_at timestamp is in the future"),
]

# Counterparty quality rules; the reason is the rule name.
COUNTERPARTY_QUALITY_RULES = [
    QualityRule("counterparty_id_not_null", "counterparty_id IS NOT NULL", "CRITICAL",
                "counterparty_id_not_null"),
    QualityRule("risk_tier_valid", _in_list("risk_tier", VALID_RISK_TIERS), "HIGH",
                "risk_tier_valid"),
]

# AML rules in order: flag, predicate, score, description, legal basis.
AML_RULES = [
    AmlRule("HIGH_VALUE_SINGLE_TXN", "amount > 100000", 0.6,
            "Single SEPA transaction exceeds EUR 100,000", "DORA Article 9 / EU AML Directive"),
    AmlRule("HIGH_RISK_JURISDICTION",
            _in_list("country_code", HIGH_RISK_COUNTRIES) + " AND amount > 1000", 0.9,
            "Transaction involving a high-risk jurisdiction",
            "FATF Recommendation 19 / EU AML Directive Article 18"),
    AmlRule("ROUND_AMOUNT", "amount % 10000 = 0 AND amount >= 10000", 0.3,
            "Suspiciously round large amount", "FATF Recommendation 20"),
]
