"""Grouped measures and the two window steps the reports use.

Means are computed as ``sum / count`` of the declared values so that results do
not depend on how rows were split across tasks (a decimal sum is exact). Window
steps run after aggregation, over one row per group, so their single partition
holds a handful of rows however large the fact is.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


#: Scale used to sum floating inputs exactly (rates and amounts carry far fewer digits).
EXACT_SCALE = 10


def _as_exact(col: Column, decimal_input: bool) -> Column:
    return col if decimal_input else col.cast(f"decimal(38,{EXACT_SCALE})")


def mean(c: str | Column, decimal_input: bool = True) -> Column:
    """sum / count as a double; an exact (decimal) sum first, one division at the end.

    The result does not depend on how rows were split across tasks.
    """
    col = _as_exact(F.col(c) if isinstance(c, str) else c, decimal_input)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def stddev_sample(c: str | Column) -> Column:
    """Sample standard deviation (null for fewer than two values).

    Spark's built-in moment aggregate merges partial (count, mean, M2) states, which
    stays numerically stable and gives exactly 0 for identical values.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.stddev_samp(col.cast("double"))


def amount_metrics() -> list[Column]:
    loan, funded = F.col("loan_amnt"), F.col("funded_amnt")
    return [
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(loan).alias("total_loan_amount"),
        F.sum(funded).alias("total_funded_amount"),
        mean(loan).alias("avg_loan_amount"),
        mean(funded).alias("avg_funded_amount"),
        F.min(loan).alias("min_loan_amount"),
        F.max(loan).alias("max_loan_amount"),
        stddev_sample(loan).alias("stddev_loan_amount"),
    ]


def rate_metrics() -> list[Column]:
    rate = F.col("int_rate")
    return [
        mean(rate).alias("avg_interest_rate"),
        F.min(rate).alias("min_interest_rate"),
        F.max(rate).alias("max_interest_rate"),
        stddev_sample(rate).alias("stddev_interest_rate"),
    ]


def payment_metrics() -> list[Column]:
    inst = F.col("installment")
    return [
        F.sum(inst).alias("total_monthly_payment"),
        mean(inst).alias("avg_monthly_payment"),
        F.sum("annual_payment_amount").alias("total_annual_payment"),
    ]


def funding_metrics() -> list[Column]:
    ratio = F.col("funding_ratio")
    return [
        mean(ratio).alias("avg_funding_ratio"),
        F.count_if(ratio == 1).alias("fully_funded_count"),
        mean("monthly_payment_ratio").alias("avg_payment_to_loan_ratio"),
    ]


def category_counts(column: str, values: dict[str, str]) -> list[Column]:
    """count_if(column == value) per (output name -> value); other values count nowhere."""
    return [F.count_if(F.col(column) == F.lit(v)).alias(name) for name, v in values.items()]


def performing_counts(flag: str = "is_performing") -> list[Column]:
    return [
        F.count_if(F.col(flag)).alias("performing_loans"),
        F.count_if(~F.col(flag)).alias("non_performing_loans"),
    ]


def performing_rate(count_col: str = "loan_count") -> Column:
    """performing loans over all rows, so a null flag lowers the rate."""
    return F.try_divide(F.col("performing_loans").cast("double"), F.col(count_col).cast("double"))


def share_of_total(measure: str) -> Column:
    """Group value over the sum across all groups (a fraction summing to 1)."""
    return F.try_divide(F.col(measure).cast("double"), F.sum(measure).over(Window.partitionBy()).cast("double"))


def period_change(measure: str, order_by: list[str]) -> Column:
    """Value minus that of the previous row in ``order_by`` order; null for the first."""
    return F.col(measure) - F.lag(measure).over(Window.orderBy(*order_by))
