"""Which status a loan was in at any moment: periods of validity, and payments by the status in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.operators.keys import with_latest, with_previous
from starmart.sources.tables import read_table


def status_changes(feed: DataFrame) -> DataFrame:
    """loan_id, event_time, loan_status: one status for each loan and moment, the one of the greatest event_id."""
    events = feed.where("event_type = 'status'")
    last = events.groupBy("loan_id", "event_time").agg(F.max(F.struct("event_id", "loan_status")).alias("last"))
    return last.select("loan_id", "event_time", "last.loan_status")


def status_periods(feed: DataFrame) -> DataFrame:
    """The periods in which each loan kept one status; the newest is open and current.

    Neighbouring events of equal status merge into one period. Neighbours are found by
    numbering all rows, so a loan with very many events spreads over many tasks; repeated,
    late or reordered events change nothing.
    """
    changes = with_previous(status_changes(feed), ["loan_id"], ["event_time"], ["event_time", "loan_status"])
    begins = changes.where(F.col("prev_event_time").isNull() | ~F.col("loan_status").eqNullSafe(F.col("prev_loan_status")))
    begins = begins.select("loan_id", "loan_status", F.col("event_time").alias("valid_from"))
    periods = with_previous(begins, ["loan_id"], ["valid_from"], ["valid_from"], "next_", back=-1)
    return periods.select(
        "loan_id", "loan_status", "valid_from", F.col("next_valid_from").alias("valid_to"), F.col("next_valid_from").isNull().alias("is_current")
    )


def loan_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status periods of every loan in the servicing feed, so that reports can show the portfolio on any date."""
    return status_periods(read_table(spark, source_dir, loans.STATUS_FEED))


def portfolio_on(periods: DataFrame, moment: str) -> DataFrame:
    """loan_id and loan_status of each loan at ``moment`` (a timestamp text), from its periods."""
    at = F.lit(moment).cast("timestamp_ntz")
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("loan_id", "loan_status")


def payments_in_status(feed: DataFrame, categories: DataFrame) -> DataFrame:
    """Payments and reversals per month, by the status that the loan was in when they happened."""
    paid = feed.where("event_type = 'payment' and amount is not null and not isnan(amount) and amount <> 0")
    paid = paid.select("event_id", "loan_id", "event_time", "amount").distinct()
    both = status_changes(feed).withColumn("is_status", F.lit(True)).unionByName(paid.withColumn("is_status", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("after", (~F.col("is_status")).cast("int"))
    known = with_latest(both, ["loan_id"], ["event_time", "after", "event_id"], "is_status", ["loan_status"]).where("not is_status")
    exact = F.col("amount").cast("decimal(28,6)")  # sums of decimals don't depend on the order of rows

    def total(wanted: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(wanted, exact)).cast("double"), F.lit(0.0))

    months = known.groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month"), F.col("latest_loan_status").alias("loan_status")).agg(
        F.count_if(F.col("amount") > 0).alias("payment_count"),
        total(F.col("amount") > 0).alias("collected"),
        F.count_if(F.col("amount") < 0).alias("reversal_count"),
        total(F.col("amount") < 0).alias("reversed"),
    )
    return months.join(categories.select("loan_status", "status_category"), "loan_status", "left").select(
        "year", "month", "loan_status", "status_category", "payment_count", "collected", "reversal_count", "reversed"
    )


def payments_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money collected per month by status, which tells recoveries after a charge-off from regular payments."""
    return payments_in_status(read_table(spark, source_dir, loans.STATUS_FEED), read_table(spark, source_dir, loans.STATUS_ATTRIBUTES))


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the jobs return, for tests.

_CHANGES = """
changes AS (
  SELECT loan_id, event_time, event_id, loan_status FROM loan_status_feed WHERE event_type = 'status'
  QUALIFY row_number() OVER (PARTITION BY loan_id, event_time ORDER BY event_id DESC) = 1
)"""

LOAN_STATUS_HISTORY_SQL = f"""
WITH {_CHANGES},
begins AS (
  SELECT * FROM changes WINDOW w AS (PARTITION BY loan_id ORDER BY event_time)
  QUALIFY row_number() OVER w = 1 OR loan_status IS DISTINCT FROM lag(loan_status) OVER w
)
SELECT loan_id, loan_status, event_time AS valid_from, lead(event_time) OVER w AS valid_to, lead(event_time) OVER w IS NULL AS is_current
FROM begins WINDOW w AS (PARTITION BY loan_id ORDER BY event_time)
"""

PAYMENTS_BY_STATUS_SQL = f"""
WITH {_CHANGES},
paid AS (
  SELECT DISTINCT event_id, loan_id, event_time, amount FROM loan_status_feed
  WHERE event_type = 'payment' AND amount IS NOT NULL AND amount::VARCHAR <> 'nan' AND amount <> 0
),
known AS (SELECT paid.*, changes.loan_status FROM paid ASOF LEFT JOIN changes ON paid.loan_id = changes.loan_id AND paid.event_time >= changes.event_time)
SELECT year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, k.loan_status, any_value(status_category) AS status_category,
       count(*) FILTER (WHERE amount > 0) AS payment_count, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS collected,
       count(*) FILTER (WHERE amount < 0) AS reversal_count, coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS reversed
FROM known k LEFT JOIN status_attributes a ON k.loan_status = a.loan_status GROUP BY ALL
"""
