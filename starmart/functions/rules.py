"""Business rules and range rules as named boolean Columns.

A rule is a ``(name, Column)`` pair where the Column is true when the row passes.
SQL three-valued logic applies: a rule whose result is unknown (a null operand)
counts as passed, as a CHECK constraint would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    check: Column

    def failed(self) -> Column:
        """True only when the rule is definitely broken (unknown passes)."""
        return F.coalesce(~self.check, F.lit(False))


def loan_business_rules() -> list[Rule]:
    """The fact's declared CHECK constraints, in their declared order."""
    loan, funded, rate, inst = F.col("loan_amnt"), F.col("funded_amnt"), F.col("int_rate"), F.col("installment")
    return [
        Rule("loan_positive", loan > 0),
        Rule("funded_positive", funded > 0),
        Rule("funded_within_loan", funded <= loan),
        Rule("rate_in_unit_range", (rate >= 0) & (rate <= 1)),
        Rule("installment_positive", inst > 0),
    ]


def loan_range_rules() -> list[Rule]:
    """Configured business ranges (inclusive), reported as warnings."""
    return [
        Rule("loan_amount_range", F.col("loan_amnt").between(1000, 100000)),
        Rule("interest_rate_range", F.col("int_rate").between(0.01, 0.50)),
        Rule("funding_ratio_max", F.col("funding_ratio") <= 1.0),
    ]
