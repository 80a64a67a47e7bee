"""Portfolio reports over the star: monthly trends, the portfolio summary and their slices.

Each report aggregates the fact by its dimension ids *before* joining the
dimensions, so the joins see one row per group instead of one per loan; the
calendar attributes are derived after aggregation for the same reason. Window
steps (previous-month change, share of all loans) then run over the few grouped
rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.calendar import calendar_columns, fiscal_calendar
from starmart.operators import metrics as M
from starmart.operators.star import join_small
from starmart.plans.star_build import FULL_STAR_SQL, LEAN_STAR_SQL, FullStar, LeanStar, load_full_star, load_lean_star
from starmart.sources.tables import read_table

TREND_KEYS = ["year", "month", "month_name", "quarter", "fiscal_year", "fiscal_quarter"]
OWNERSHIP_COUNTS = {"rent_count": "RENT", "own_count": "OWN", "mortgage_count": "MORTGAGE"}

SUMMARY_MEASURES = [
    "loan_count",
    "loan_percentage",
    "total_loan_amount",
    "total_funded_amount",
    "avg_loan_amount",
    "avg_funded_amount",
    "min_loan_amount",
    "max_loan_amount",
    "stddev_loan_amount",
    "avg_interest_rate",
    "min_interest_rate",
    "max_interest_rate",
    "stddev_interest_rate",
    "total_monthly_payment",
    "avg_monthly_payment",
    "total_annual_payment",
    "avg_funding_ratio",
    "fully_funded_count",
    "avg_payment_to_loan_ratio",
]


def _calendar(date_col: str, names: list[str]) -> list:
    cols = calendar_columns(date_col)
    return [cols[n].cast("int").alias(n) if n not in ("month_name", "day_name") else cols[n].alias(n) for n in names]


def monthly_trends_report(
    fact: DataFrame,
    ownership_dim: DataFrame,
    status_dim: DataFrame,
    date_dim: DataFrame,
    status_flags: DataFrame,
) -> DataFrame:
    """One row per issue month: volume, rate, their change, ownership mix, performing share.

    ``status_flags`` maps loan_status to is_performing (exact text; unmapped -> null).
    """
    ids = ["issue_d_id", "home_ownership_id", "loan_status_id"]
    # Exact decimal partial sums: the report does not depend on how rows were split.
    amount = F.col("loan_amnt").cast(f"decimal(38,{M.EXACT_SCALE})")
    rate = F.col("int_rate").cast(f"decimal(38,{M.EXACT_SCALE})")
    pre = fact.groupBy(*ids).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(amount).alias("_amt"),
        F.count(amount).alias("_amt_n"),
        F.sum(rate).alias("_rate"),
        F.count(rate).alias("_rate_n"),
    )
    status = join_small(status_dim.select("loan_status_id", "loan_status"), status_flags.select("loan_status", "is_performing"), "loan_status", "left")
    grouped = (
        join_small(join_small(join_small(pre, date_dim.select("issue_d_id", "issue_d"), "issue_d_id", "inner"),
                              ownership_dim.select("home_ownership_id", "home_ownership"), "home_ownership_id", "inner"),
                   status, "loan_status_id", "inner")
        .groupBy("issue_d")
        .agg(
            F.sum("_n").alias("loan_count"),
            F.sum("_amt").cast("double").alias("total_volume"),
            F.try_divide(F.sum("_amt").cast("double"), F.sum("_amt_n").cast("double")).alias("avg_loan_size"),
            F.try_divide(F.sum("_rate").cast("double"), F.sum("_rate_n").cast("double")).alias("avg_rate"),
            *[F.sum(F.when(F.col("home_ownership") == v, F.col("_n")).otherwise(0)).alias(k) for k, v in OWNERSHIP_COUNTS.items()],
            F.sum(F.when(F.col("is_performing"), F.col("_n")).otherwise(0)).alias("performing_loans"),
            F.sum(F.when(~F.col("is_performing"), F.col("_n")).otherwise(0)).alias("non_performing_loans"),
        )
    )
    order = ["issue_d"]
    out = grouped.select(
        *_calendar("issue_d", TREND_KEYS),
        F.col("loan_count").cast("bigint"),
        M.period_change("loan_count", order).cast("bigint").alias("loan_count_change"),
        F.col("total_volume").cast("double"),
        F.col("avg_loan_size").cast("double"),
        M.period_change("total_volume", order).cast("double").alias("volume_change"),
        F.col("avg_rate").cast("double"),
        M.period_change("avg_rate", order).cast("double").alias("rate_change"),
        *[F.col(k).cast("bigint") for k in OWNERSHIP_COUNTS],
        F.col("performing_loans").cast("bigint"),
        F.col("non_performing_loans").cast("bigint"),
        M.performing_rate().alias("performing_rate"),
    )
    return out


def monthly_trends_of(star: LeanStar, status_attributes: DataFrame) -> DataFrame:
    return monthly_trends_report(star.fact, star.ownership_dim, star.status_dim, star.date_dim, status_attributes)


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly portfolio trends over a fresh lean star built from ``source_dir``."""
    star = load_lean_star(spark, source_dir)
    return monthly_trends_of(star, read_table(spark, source_dir, loans.STATUS_ATTRIBUTES))


def latest_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly trends, newest month first; changes still look back in time."""
    return monthly_trends(spark, source_dir).select(
        "year", "month", "loan_count", "loan_count_change", "total_volume", "volume_change", "avg_rate", "rate_change", "performing_rate"
    ).orderBy(F.desc("year"), F.desc("month"))


def loan_summary_report(
    fact: DataFrame, ownership_dim: DataFrame, status_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """One row per ownership, status and issue month over the full (typed, enriched) star."""
    ids = ["home_ownership_id", "loan_status_id", "issue_d_id"]
    grouped = fact.groupBy(*ids).agg(*M.amount_metrics(), *M.rate_metrics(), *M.payment_metrics(), *M.funding_metrics())
    joined = join_small(
        join_small(
            join_small(grouped, ownership_dim.select("home_ownership_id", "home_ownership", "home_ownership_desc"), "home_ownership_id", "inner"),
            status_dim.select("loan_status_id", "loan_status", "status_category", "is_performing"),
            "loan_status_id",
            "inner",
        ),
        date_dim.select("issue_d_id", "issue_d"),
        "issue_d_id",
        "inner",
    )
    return joined.select(
        "home_ownership",
        "home_ownership_desc",
        "loan_status",
        "status_category",
        "is_performing",
        *_calendar("issue_d", ["year", "quarter", "month", "month_name", "fiscal_year", "fiscal_quarter"]),
        F.col("loan_count").cast("bigint"),
        M.share_of_total("loan_count").alias("loan_percentage"),
        *[F.col(c) for c in SUMMARY_MEASURES if c not in ("loan_count", "loan_percentage")],
    ).withColumn("fully_funded_count", F.col("fully_funded_count").cast("bigint"))


def loan_summary_of(star: FullStar) -> DataFrame:
    return loan_summary_report(star.fact, star.ownership_dim, star.status_dim, star.date_dim)


def loan_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio summary over a fresh full star built from ``source_dir``."""
    return loan_summary_of(load_full_star(spark, source_dir, numbered=False))


def summary_for_year(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """One year of the summary, largest total first; shares stay relative to all years."""
    return (
        loan_summary(spark, source_dir)
        .where(F.col("year") == year)
        .select("home_ownership", "loan_status", "month", "loan_count", "loan_percentage", "total_loan_amount")
        .orderBy(F.desc("total_loan_amount"))
    )


# ---------------------------------------------------------------- star join slices


def star_rows_of(star: FullStar) -> DataFrame:
    """Fact rows joined to the three enriched dimensions, with natural values and fact measures."""
    return join_small(
        join_small(
            join_small(
                star.fact,
                star.ownership_dim.select("home_ownership_id", "home_ownership"),
                "home_ownership_id",
                "inner",
            ),
            star.status_dim.select("loan_status_id", "loan_status", "status_category", "is_performing"),
            "loan_status_id",
            "inner",
        ),
        star.date_dim.select("issue_d_id", "issue_d"),
        "issue_d_id",
        "inner",
    )


STAR_ROW_COLUMNS = [
    "loan_fact_id",
    "home_ownership",
    "loan_status",
    "status_category",
    "is_performing",
    "issue_d",
    "loan_amnt",
    "funded_amnt",
    "int_rate",
    "installment",
]


def star_join_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_rows_of(load_full_star(spark, source_dir)).select(*STAR_ROW_COLUMNS)


def sample_star(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n smallest fact ids of the star join (a top-n, not a scan of everything to the driver).

    Every fact row has its dimension rows, so the n first facts are found before the join.
    """
    star = load_full_star(spark, source_dir)
    rows = star_rows_of(replace(star, fact=star.fact.orderBy("loan_fact_id").limit(n)))
    return rows.select("loan_fact_id", "loan_amnt", "home_ownership", "loan_status", "issue_d").orderBy("loan_fact_id").limit(n)


def amount_metrics_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = star_rows_of(load_full_star(spark, source_dir, numbered=False))
    return rows.groupBy("loan_status").agg(*M.amount_metrics()).withColumn("loan_count", F.col("loan_count").cast("bigint"))


def rate_metrics_by_term(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = load_full_star(spark, source_dir, numbered=False).fact
    return fact.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("loan_count"), *M.rate_metrics())


def payment_metrics_by_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = star_rows_of(load_full_star(spark, source_dir, numbered=False))
    return rows.groupBy("home_ownership").agg(*M.payment_metrics())


def funding_metrics_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = star_rows_of(load_full_star(spark, source_dir, numbered=False))
    return rows.groupBy("issue_d").agg(*M.funding_metrics()).withColumn(
        "fully_funded_count", F.col("fully_funded_count").cast("bigint")
    )


def performing_rate_by_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = star_rows_of(load_full_star(spark, source_dir, numbered=False))
    return (
        rows.groupBy("home_ownership")
        .agg(F.count(F.lit(1)).cast("bigint").alias("loan_count"), *M.performing_counts())
        .withColumn("performing_rate", M.performing_rate())
        .select(
            "home_ownership",
            "loan_count",
            F.col("performing_loans").cast("bigint"),
            F.col("non_performing_loans").cast("bigint"),
            "performing_rate",
        )
    )


def fiscal_quarter_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = star_rows_of(load_full_star(spark, source_dir, numbered=False))
    fiscal = fiscal_calendar("issue_d")
    return (
        rows.withColumns(fiscal)
        .groupBy("fiscal_year", "fiscal_quarter")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loan_count"),
            F.sum("loan_amnt").alias("total_loan_amount"),
            M.mean("int_rate").alias("avg_interest_rate"),
            F.sum("installment").alias("total_monthly_payment"),
            M.mean("funding_ratio").alias("avg_funding_ratio"),
            F.count_if(F.col("is_performing")).alias("performing_loans"),
        )
        .withColumn("performing_rate", M.performing_rate())
        .drop("performing_loans")
    )


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the reports return, for tests.

#: Monthly trends over the lean star joined to its dimensions.
MONTHLY_TRENDS_SQL = "WITH " + LEAN_STAR_SQL + """,
star AS (
  SELECT f.*, o.home_ownership, s.loan_status, d.issue_d, a.is_performing
  FROM fact f
  JOIN own_dim o USING (home_ownership_id)
  JOIN status_dim s USING (loan_status_id)
  JOIN date_dim d USING (issue_d_id)
  LEFT JOIN status_attributes a ON a.loan_status = s.loan_status
),
m AS (
  SELECT issue_d, count(*) AS loan_count, sum(loan_amnt) AS total_volume, avg(loan_amnt) AS avg_loan_size,
         avg(int_rate) AS avg_rate,
         count(*) FILTER (WHERE home_ownership = 'RENT') AS rent_count,
         count(*) FILTER (WHERE home_ownership = 'OWN') AS own_count,
         count(*) FILTER (WHERE home_ownership = 'MORTGAGE') AS mortgage_count,
         count(*) FILTER (WHERE is_performing) AS performing_loans,
         count(*) FILTER (WHERE NOT is_performing) AS non_performing_loans
  FROM star GROUP BY issue_d
)
SELECT year(issue_d)::INTEGER AS year, month(issue_d)::INTEGER AS month, strftime(issue_d, '%B') AS month_name,
       quarter(issue_d)::INTEGER AS quarter,
       (CASE WHEN month(issue_d) >= 4 THEN year(issue_d) ELSE year(issue_d) - 1 END)::INTEGER AS fiscal_year,
       (((month(issue_d) + 8) % 12) // 3 + 1)::INTEGER AS fiscal_quarter,
       loan_count::BIGINT AS loan_count,
       (loan_count - lag(loan_count) OVER w)::BIGINT AS loan_count_change,
       total_volume::DOUBLE AS total_volume, avg_loan_size::DOUBLE AS avg_loan_size,
       (total_volume - lag(total_volume) OVER w)::DOUBLE AS volume_change,
       avg_rate::DOUBLE AS avg_rate, (avg_rate - lag(avg_rate) OVER w)::DOUBLE AS rate_change,
       rent_count::BIGINT AS rent_count, own_count::BIGINT AS own_count, mortgage_count::BIGINT AS mortgage_count,
       performing_loans::BIGINT AS performing_loans, non_performing_loans::BIGINT AS non_performing_loans,
       performing_loans::DOUBLE / loan_count AS performing_rate
FROM m
WINDOW w AS (ORDER BY issue_d)
"""


LATEST_TRENDS_SQL = (
    "SELECT year, month, loan_count, loan_count_change, total_volume, volume_change, avg_rate, rate_change, "
    "performing_rate FROM (" + MONTHLY_TRENDS_SQL + ") ORDER BY year DESC, month DESC"
)

_CALENDAR_SQL = """year(issue_d)::INTEGER AS year, quarter(issue_d)::INTEGER AS quarter, month(issue_d)::INTEGER AS month,
       strftime(issue_d, '%B') AS month_name,
       (CASE WHEN month(issue_d) >= 4 THEN year(issue_d) ELSE year(issue_d) - 1 END)::INTEGER AS fiscal_year,
       (((month(issue_d) + 8) % 12) // 3 + 1)::INTEGER AS fiscal_quarter"""

#: Portfolio summary per ownership, status and issue month.
LOAN_SUMMARY_SQL = "WITH " + FULL_STAR_SQL + """,
g AS (
  SELECT home_ownership, home_ownership_desc, loan_status, status_category, is_performing, issue_d,
         count(*) AS loan_count, sum(loan_amnt) AS total_loan_amount, sum(funded_amnt) AS total_funded_amount,
         CAST(sum(loan_amnt) AS DOUBLE) / count(loan_amnt) AS avg_loan_amount,
         CAST(sum(funded_amnt) AS DOUBLE) / count(funded_amnt) AS avg_funded_amount,
         min(loan_amnt) AS min_loan_amount, max(loan_amnt) AS max_loan_amount,
         stddev_samp(CAST(loan_amnt AS DOUBLE)) AS stddev_loan_amount,
         CAST(sum(int_rate) AS DOUBLE) / count(int_rate) AS avg_interest_rate,
         min(int_rate) AS min_interest_rate, max(int_rate) AS max_interest_rate,
         stddev_samp(CAST(int_rate AS DOUBLE)) AS stddev_interest_rate,
         sum(installment) AS total_monthly_payment,
         CAST(sum(installment) AS DOUBLE) / count(installment) AS avg_monthly_payment,
         sum(annual_payment_amount) AS total_annual_payment,
         avg(funding_ratio) AS avg_funding_ratio,
         count(*) FILTER (WHERE funding_ratio = 1) AS fully_funded_count,
         avg(monthly_payment_ratio) AS avg_payment_to_loan_ratio
  FROM star_rows
  GROUP BY home_ownership, home_ownership_desc, loan_status, status_category, is_performing, issue_d
)
SELECT home_ownership, home_ownership_desc, loan_status, status_category, is_performing,
       """ + _CALENDAR_SQL + """,
       loan_count::BIGINT AS loan_count, loan_count::DOUBLE / sum(loan_count) OVER () AS loan_percentage,
       total_loan_amount::DECIMAL(28,2) AS total_loan_amount, total_funded_amount::DECIMAL(28,2) AS total_funded_amount,
       avg_loan_amount, avg_funded_amount, min_loan_amount, max_loan_amount, stddev_loan_amount,
       avg_interest_rate, min_interest_rate, max_interest_rate, stddev_interest_rate,
       total_monthly_payment::DECIMAL(28,2) AS total_monthly_payment, avg_monthly_payment,
       total_annual_payment::DECIMAL(31,2) AS total_annual_payment,
       avg_funding_ratio, fully_funded_count::BIGINT AS fully_funded_count, avg_payment_to_loan_ratio
FROM g
"""

SUMMARY_FOR_YEAR_SQL = (
    "SELECT home_ownership, loan_status, month, loan_count, loan_percentage, total_loan_amount FROM ("
    + LOAN_SUMMARY_SQL
    + ") WHERE year = 2016 ORDER BY total_loan_amount DESC"
)

STAR_JOIN_ROWS_SQL = "WITH " + FULL_STAR_SQL + """
SELECT loan_fact_id::BIGINT AS loan_fact_id, home_ownership, loan_status, status_category, is_performing, issue_d,
       loan_amnt, funded_amnt, int_rate, installment
FROM star_rows
"""

SAMPLE_STAR_SQL = (
    "SELECT loan_fact_id, loan_amnt, home_ownership, loan_status, issue_d FROM ("
    + STAR_JOIN_ROWS_SQL
    + ") ORDER BY loan_fact_id LIMIT 5"
)

AMOUNT_METRICS_BY_STATUS_SQL = "WITH " + FULL_STAR_SQL + """
SELECT loan_status, count(*)::BIGINT AS loan_count, sum(loan_amnt)::DECIMAL(28,2) AS total_loan_amount,
       sum(funded_amnt)::DECIMAL(28,2) AS total_funded_amount,
       CAST(sum(loan_amnt) AS DOUBLE) / count(loan_amnt) AS avg_loan_amount,
       CAST(sum(funded_amnt) AS DOUBLE) / count(funded_amnt) AS avg_funded_amount,
       min(loan_amnt) AS min_loan_amount, max(loan_amnt) AS max_loan_amount,
       stddev_samp(CAST(loan_amnt AS DOUBLE)) AS stddev_loan_amount
FROM star_rows GROUP BY loan_status
"""

RATE_METRICS_BY_TERM_SQL = "WITH " + FULL_STAR_SQL + """
SELECT term, count(*)::BIGINT AS loan_count, CAST(sum(int_rate) AS DOUBLE) / count(int_rate) AS avg_interest_rate,
       min(int_rate) AS min_interest_rate, max(int_rate) AS max_interest_rate,
       stddev_samp(CAST(int_rate AS DOUBLE)) AS stddev_interest_rate
FROM typed_fact GROUP BY term
"""

PAYMENT_METRICS_BY_OWNERSHIP_SQL = "WITH " + FULL_STAR_SQL + """
SELECT home_ownership, sum(installment)::DECIMAL(28,2) AS total_monthly_payment,
       CAST(sum(installment) AS DOUBLE) / count(installment) AS avg_monthly_payment,
       sum(annual_payment_amount)::DECIMAL(31,2) AS total_annual_payment
FROM star_rows GROUP BY home_ownership
"""

FUNDING_METRICS_BY_MONTH_SQL = "WITH " + FULL_STAR_SQL + """
SELECT issue_d, avg(funding_ratio) AS avg_funding_ratio,
       (count(*) FILTER (WHERE funding_ratio = 1))::BIGINT AS fully_funded_count,
       avg(monthly_payment_ratio) AS avg_payment_to_loan_ratio
FROM star_rows GROUP BY issue_d
"""

PERFORMING_RATE_BY_OWNERSHIP_SQL = "WITH " + FULL_STAR_SQL + """
SELECT home_ownership, count(*)::BIGINT AS loan_count,
       (count(*) FILTER (WHERE is_performing))::BIGINT AS performing_loans,
       (count(*) FILTER (WHERE NOT is_performing))::BIGINT AS non_performing_loans,
       (count(*) FILTER (WHERE is_performing))::DOUBLE / count(*) AS performing_rate
FROM star_rows GROUP BY home_ownership
"""

FISCAL_QUARTER_PORTFOLIO_SQL = "WITH " + FULL_STAR_SQL + """
SELECT (CASE WHEN month(issue_d) >= 4 THEN year(issue_d) ELSE year(issue_d) - 1 END)::INTEGER AS fiscal_year,
       (((month(issue_d) + 8) % 12) // 3 + 1)::INTEGER AS fiscal_quarter,
       count(*)::BIGINT AS loan_count, sum(loan_amnt)::DECIMAL(28,2) AS total_loan_amount,
       CAST(sum(int_rate) AS DOUBLE) / count(int_rate) AS avg_interest_rate,
       sum(installment)::DECIMAL(28,2) AS total_monthly_payment,
       avg(funding_ratio) AS avg_funding_ratio,
       (count(*) FILTER (WHERE is_performing))::DOUBLE / count(*) AS performing_rate
FROM star_rows GROUP BY ALL
"""
