"""Refresh jobs: build the star from the raw listings and replace the warehouse tables.

Every job takes ``(spark, source_dir)`` and, where it writes, an optional
:class:`~starmart.sources.warehouse.Warehouse` (default: a ``loan_star`` database
under the cluster's shared folder).
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.calendar import calendar_columns
from starmart.functions.rules import loan_business_rules
from starmart.functions.text import month_year_date, percent_fraction
from starmart.operators.profile import present
from starmart.operators.quality import flag_rows
from starmart.plans.star_build import (
    LEAN_STAR_SQL,
    LeanStar,
    load_full_star,
    load_lean_star,
    write_full_star,
    write_lean_star,
)
from starmart.session import materialize
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)


def run_counts(star: LeanStar) -> dict[str, int]:
    """Raw and clean shape, dimension sizes and fact rows of a (written) lean star."""
    clean = star.clean
    return {
        "raw_rows": clean.raw_rows,
        "raw_columns": clean.raw_columns,
        "clean_rows": clean.clean_row_count,
        "clean_columns": len(clean.kept),
        "home_ownership_values": star.ownership_dim.count(),
        "loan_status_values": star.status_dim.count(),
        "issue_dates": star.date_dim.count(),
        "fact_rows": star.fact.count(),
    }


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "measure string, value bigint")


def refresh_lean(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> LeanStar:
    """Build the lean star and replace the four tables (dimensions first, fact last)."""
    return write_reported(warehouse or Warehouse(spark), load_lean_star(spark, source_dir))


def write_reported(warehouse: Warehouse, star: LeanStar) -> LeanStar:
    """Write the star, and its counts to the table ``refresh_report`` and the log."""
    written = write_lean_star(warehouse, star)
    written.counts = run_counts(written)
    warehouse.replace("refresh_report", counts_frame(warehouse.spark, written.counts))
    LOG.info("refreshed %s: %s", warehouse.database, written.counts)
    return written


def loan_star_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Full refresh of the lean star; returns the fact as stored."""
    return refresh_lean(spark, source_dir, warehouse).fact


def run_summary(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The counts a refresh reports: raw and clean shape, dimension sizes, fact rows."""
    return counts_frame(spark, refresh_lean(spark, source_dir, warehouse).counts)


def warehouse_full_build(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build and write the declared full warehouse; returns the fact as stored."""
    wh = warehouse or Warehouse(spark, database=loans.FULL_DATABASE)
    star = load_full_star(spark, source_dir, as_of=as_of, batch_id=wh.run)
    return write_full_star(wh, star).fact


# ------------------------------------------------------------- dimension views


def category_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both category dimensions stacked as (dimension, value, id)."""
    star = load_lean_star(spark, source_dir)
    own = star.ownership_dim.select(
        F.lit("home_ownership").alias("dimension"), F.col("home_ownership").alias("value"), F.col("home_ownership_id").alias("id")
    )
    status = star.status_dim.select(
        F.lit("loan_status").alias("dimension"), F.col("loan_status").alias("value"), F.col("loan_status_id").alias("id")
    )
    return own.unionByName(status)


def issue_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension over observed issue months with calendar and fiscal attributes."""
    star = load_lean_star(spark, source_dir)
    dates = star.date_dim.select("issue_d_id", "issue_d")
    return dates.select("issue_d_id", "issue_d", *[c.alias(n) for n, c in calendar_columns("issue_d").items()])


def status_dimension_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_full_star(spark, source_dir, numbered=False)
    return star.status_dim.select(
        F.col("loan_status_id").cast("bigint"), "loan_status", "loan_status_desc", "status_category", "is_performing"
    )


def ownership_dimension_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    star = load_full_star(spark, source_dir, numbered=False)
    return star.ownership_dim.select(F.col("home_ownership_id").cast("bigint"), "home_ownership", "home_ownership_desc")


def fact_identity_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """loan_fact_id for every clean row, 1.. in file order, with its file position."""
    from starmart.operators.star import fact_identity

    from starmart.plans.star_build import ORDER_KEY, clean_loans

    clean = clean_loans(read_table(spark, source_dir, loans.LISTINGS))
    rows = clean.rows.select(ORDER_KEY, *loans.FILE_ORDER)
    return fact_identity(rows, [ORDER_KEY], "loan_fact_id", 1).select("loan_fact_id", *loans.FILE_ORDER)


# ------------------------------------------------------------- raw-row parsing and flags


def parse_text_fields(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """issue_d to a date and percent texts to fractions for every raw row (lenient by default)."""
    from starmart.functions.text import month_year_date_strict

    raw = read_table(spark, source_dir, loans.LISTINGS)
    issue = month_year_date_strict("issue_d") if strict else month_year_date("issue_d")
    return raw.select(
        "id",
        "source_file",
        "line_no",
        issue.alias("issue_date"),
        percent_fraction("int_rate").alias("int_rate_value"),
        percent_fraction("revol_util").alias("revol_util_value"),
    )


def flagged_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with its failed business rules and quality score (NaN counts as unknown)."""
    typed = raw.select(
        "id",
        "source_file",
        "line_no",
        present(raw, "loan_amnt").alias("loan_amnt"),
        present(raw, "funded_amnt").alias("funded_amnt"),
        percent_fraction("int_rate").alias("int_rate"),
        present(raw, "installment").alias("installment"),
    )
    return flag_rows(typed, loan_business_rules()).select(
        "id", "source_file", "line_no", "data_quality_score", "has_data_issues", "validation_errors"
    )


def row_quality_flags(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Flag every raw record and write the failing ones to a quarantine table."""
    flagged = flagged_raw_rows(read_table(spark, source_dir, loans.LISTINGS))
    wh = warehouse or Warehouse(spark)
    wh.replace("quarantined_listings", flagged.where(F.col("has_data_issues")))
    return flagged


def csv_star_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    spec: loans.RefreshSpec = loans.RefreshSpec(max_null_count=None),
) -> DataFrame:
    """The full refresh started from delivered CSV text: parse, type, prune, clean, build, write.

    Columns are pruned by their share of nulls alone, so a delivery of any size loads. A file
    without records or without a required field stops the load before anything is
    written; only ``application_type`` may be missing, as older files lack it.
    """
    from starmart.plans.csv_loads import file_contracts, parsed_deliveries, typed_loan_records
    from starmart.plans.star_build import clean_loans, lean_star

    lines = read_table(spark, source_dir, loans.CSV_LINES)
    required = [c for c in loans.REQUIRED_FIELDS if c != "application_type"]
    parsed = parsed_deliveries(spark, source_dir)
    # The contracts, the quarantine and the stored records each go through all parsed records.
    parsed.records = materialize(parsed.records, stable=True)
    failed = [r["source_file"] for r in file_contracts(lines, parsed, required).where("not passed").limit(5).collect()]
    if failed:
        raise ValueError(f"delivered files fail their input contract: {', '.join(failed)}")
    wh = warehouse or Warehouse(spark)
    records = typed_loan_records(spark, source_dir, wh, parsed)
    parsed.records.unpersist()
    return write_reported(wh, lean_star(clean_loans(records, spec), spec)).fact


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the dimension jobs return, for tests.

CATEGORY_DIMENSIONS_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT 'home_ownership' AS dimension, home_ownership AS value, home_ownership_id::BIGINT AS id FROM own_dim
UNION ALL
SELECT 'loan_status', loan_status, loan_status_id FROM status_dim
"""

def calendar_sql(d: str) -> str:
    """Calendar attributes of date column ``d`` (weeks start on Sunday; fiscal year from April)."""
    return f"""year({d})::INTEGER AS year, quarter({d})::INTEGER AS quarter, month({d})::INTEGER AS month,
       day({d})::INTEGER AS day, strftime({d}, '%B') AS month_name, strftime({d}, '%A') AS day_name,
       dayofyear({d})::INTEGER AS day_of_year,
       (floor((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) / 7) + 1)::INTEGER AS week_of_year,
       (CASE WHEN dayofweek({d}) IN (0, 6) THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
       (CASE WHEN {d} = last_day({d}) THEN 1 ELSE 0 END)::INTEGER AS is_month_end,
       (CASE WHEN {d} = last_day({d}) AND month({d}) IN (3, 6, 9, 12) THEN 1 ELSE 0 END)::INTEGER AS is_quarter_end,
       (CASE WHEN month({d}) = 12 AND day({d}) = 31 THEN 1 ELSE 0 END)::INTEGER AS is_year_end,
       (CASE WHEN month({d}) >= 4 THEN year({d}) ELSE year({d}) - 1 END)::INTEGER AS fiscal_year,
       (((month({d}) + 8) % 12) // 3 + 1)::INTEGER AS fiscal_quarter"""


ISSUE_DATE_DIMENSION_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT issue_d_id::BIGINT AS issue_d_id, issue_d, """ + calendar_sql("issue_d") + """
FROM date_dim
"""

STATUS_DIMENSION_ENRICHED_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT loan_status_id::BIGINT AS loan_status_id, s.loan_status, a.loan_status_desc, a.status_category, a.is_performing
FROM status_dim s LEFT JOIN status_attributes a ON a.loan_status = s.loan_status
"""

OWNERSHIP_DIMENSION_ENRICHED_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT home_ownership_id::BIGINT AS home_ownership_id, o.home_ownership, c.home_ownership_desc
FROM own_dim o LEFT JOIN ownership_codes c ON c.home_ownership = o.home_ownership
"""

FACT_IDENTITY_KEYS_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT row_number() OVER (ORDER BY _ord)::BIGINT AS loan_fact_id, source_file, line_no FROM parsed
"""

RUN_SUMMARY_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT 'raw_rows' AS measure, (SELECT count(*) FROM loan_listings)::BIGINT AS value
UNION ALL SELECT 'raw_columns', (SELECT count(*) FROM (DESCRIBE loan_listings))
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM parsed)
UNION ALL SELECT 'clean_columns', (SELECT """ + " + ".join(
    f'"k_{n}"::INTEGER' for n, _ in loans.LISTING_COLUMNS
) + """ FROM kept)
UNION ALL SELECT 'home_ownership_values', (SELECT count(*) FROM own_dim)
UNION ALL SELECT 'loan_status_values', (SELECT count(*) FROM status_dim)
UNION ALL SELECT 'issue_dates', (SELECT count(*) FROM date_dim)
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM fact)
"""

_PERCENT_SQL = "CASE WHEN regexp_matches(regexp_replace(trim({c}), '%+$', ''), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(trim({c}), '%+$', '') AS DOUBLE) / 100 END"

PARSE_TEXT_FIELDS_SQL = """
SELECT id, source_file, line_no,
       CASE WHEN regexp_matches(issue_d, '^[A-Za-z]{3}-[0-9]{4}$')
                 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(substr(issue_d, 1, 3))) > 0
            THEN make_date(CAST(substr(issue_d, 5, 4) AS INTEGER),
                           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                         lower(substr(issue_d, 1, 3))), 1) END AS issue_date,
       """ + _PERCENT_SQL.format(c="int_rate") + """ AS int_rate_value,
       """ + _PERCENT_SQL.format(c="revol_util") + """ AS revol_util_value
FROM loan_listings
"""

ROW_QUALITY_FLAGS_SQL = """
WITH v AS (
  SELECT id, source_file, line_no,
         CASE WHEN NOT isnan(loan_amnt) THEN loan_amnt END AS loan_amnt,
         CASE WHEN NOT isnan(funded_amnt) THEN funded_amnt END AS funded_amnt,
         """ + _PERCENT_SQL.format(c="int_rate") + """ AS int_rate,
         CASE WHEN NOT isnan(installment) THEN installment END AS installment
  FROM loan_listings
),
f AS (
  SELECT id, source_file, line_no,
         list_filter([CASE WHEN loan_amnt <= 0 THEN 'loan_positive' END,
                      CASE WHEN funded_amnt <= 0 THEN 'funded_positive' END,
                      CASE WHEN funded_amnt > loan_amnt THEN 'funded_within_loan' END,
                      CASE WHEN int_rate < 0 OR int_rate > 1 THEN 'rate_in_unit_range' END,
                      CASE WHEN installment <= 0 THEN 'installment_positive' END], lambda x: x IS NOT NULL) AS failed
  FROM v
)
SELECT id, source_file, line_no, (floor(100 * (5 - len(failed)) / 5))::SMALLINT AS data_quality_score,
       len(failed) > 0 AS has_data_issues,
       CASE WHEN len(failed) > 0 THEN array_to_string(failed, ';') END AS validation_errors
FROM f
"""
