"""Analytics over every delivered listing: latest versions, duplicates, text variants, estimates.

All groupings here are plain aggregations with map-side partial aggregation, so a
loan id or a category value that fills a third of the table is pre-reduced in
every task before the shuffle. Text normalisation that needs full Unicode case
folding runs on distinct raw values after aggregation, never per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import full_casefold_normal_form, month_year_date, percent_fraction, strip_spaces
from starmart.operators import metrics as M
from starmart.operators.profile import SKETCH_LG_K, present
from starmart.sources.tables import read_table


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, loans.LISTINGS)


def latest_versions(raw: DataFrame, key: str = "id", order: tuple[str, ...] = loans.FILE_ORDER) -> DataFrame:
    """One row per ``key``: the record with the greatest ``order``; exact copies collapse.

    ``max`` over a struct led by the order columns picks the latest record in one
    partially aggregated pass. Callers project to the columns they need first, so
    large text columns do not travel through the shuffle.
    """
    rest = [c for c in raw.columns if c not in order]
    latest = raw.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in order + tuple(r for r in rest if r != key)], key).select(
        *raw.columns
    )


def latest_loan_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_versions(_raw(spark, source_dir))


def duplicate_loan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans delivered more than once: copies of a record, re-listings and status changes.

    Three partial aggregations (record, then file, then loan) replace distinct
    counts, so a heavily repeated loan is reduced map-side at each step.
    """
    raw = _raw(spark, source_dir)
    per_record = raw.groupBy("id", "source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_n"), F.max("loan_status").alias("_st")
    )
    per_file = per_record.groupBy("id", "source_file").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_lines"),
        F.min("_st").alias("_lo"),
        F.max("_st").alias("_hi"),
    )
    per_loan = per_file.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("record_count"),
        F.sum("_lines").cast("bigint").alias("distinct_records"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    return per_loan.where(F.col("record_count") > 1).select(
        "id",
        "record_count",
        "distinct_records",
        "file_count",
        (F.col("record_count") - F.col("distinct_records")).alias("exact_repeats"),
        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("status_changed"),
    )


def charged_off(status: str = "loan_status"):
    return F.lower(strip_spaces(status)).endswith("charged off")


def grade_state_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current portfolio per grade and state from each loan's latest listing."""
    needed = ["id", *loans.FILE_ORDER, "grade", "addr_state", "loan_amnt", "int_rate", "loan_status"]
    latest = latest_versions(_raw(spark, source_dir).select(*needed))
    amount = present(latest, "loan_amnt")
    return (
        latest.where(amount.isNotNull())
        .groupBy("grade", "addr_state")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loan_count"),
            F.sum(amount.cast(f"decimal(38,{M.EXACT_SCALE})")).cast("double").alias("total_amount"),
            M.mean(percent_fraction("int_rate"), decimal_input=False).alias("avg_rate"),
            F.count_if(charged_off()).alias("_co"),
        )
        .withColumn("charged_off_share", F.col("_co") / F.col("loan_count"))
        .drop("_co")
    )


#: Category columns whose values split dimension members when they differ only
#: in case or surrounding white space.
VARIANT_COLUMNS = ["home_ownership", "loan_status", "term", "application_type", "verification_status", "emp_title"]


def text_value_variants(spark: SparkSession, source_dir: str, columns: list[str] = VARIANT_COLUMNS) -> DataFrame:
    """Raw values whose normal form (trimmed, fully case-folded) is shared with another raw value."""
    raw = _raw(spark, source_dir)
    cells = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("c")
    ).select("c.*")
    counts = cells.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count")
    )
    normal = counts.withColumn("normal_form", full_casefold_normal_form("raw_value"))
    variants = normal.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("column_name", "normal_form")))
    return variants.where(F.col("_k") > 1).select("column_name", "normal_form", "raw_value", "record_count")


def top_emp_titles(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The most frequent employer titles after trimming, collapsing spaces and case folding."""
    latest = latest_versions(_raw(spark, source_dir).select("id", *loans.FILE_ORDER, "emp_title"))
    latest = latest.where(F.col("emp_title").isNotNull())
    raw_counts = latest.groupBy("emp_title").agg(F.count(F.lit(1)).alias("_n"))
    normal = raw_counts.withColumn("title_normal", full_casefold_normal_form("emp_title", collapse_inner=True))
    grouped = normal.groupBy("title_normal").agg(
        F.sum("_n").cast("bigint").alias("loan_count"), F.count(F.lit(1)).cast("bigint").alias("raw_variants")
    )
    ranked = grouped.orderBy(F.desc("loan_count"), F.asc("title_normal")).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("loan_count"), F.asc("title_normal"))).cast("int").alias("rank"),
        "title_normal",
        "loan_count",
        "raw_variants",
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile of loan amount per grade (mergeable sketches, rank error 1/accuracy)."""
    raw = _raw(spark, source_dir)
    amount = present(raw, "loan_amnt")
    q = F.percentile_approx(amount, [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        raw.where(amount.isNotNull())
        .groupBy("grade")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), q.alias("_q"))
        .select(
            "grade",
            "row_count",
            *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
        )
    )


def approx_monthly_distinct_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per issue month: records (exact) and an HLL-sketch estimate of distinct borrowers."""
    raw = _raw(spark, source_dir)
    month = month_year_date("issue_d")
    return (
        raw.select(month.alias("issue_month"), "member_id")
        .where(F.col("issue_month").isNotNull())
        .groupBy("issue_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loan_records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("member_id", SKETCH_LG_K)).cast("double").alias("approx_borrowers"),
        )
    )


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the listing analytics return, for tests.

LATEST_LOAN_VERSION_SQL = """
SELECT * FROM loan_listings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) = 1
"""

DUPLICATE_LOAN_RECORDS_SQL = """
SELECT id, count(*)::BIGINT AS record_count,
       count(DISTINCT (source_file, line_no))::BIGINT AS distinct_records,
       count(DISTINCT source_file)::BIGINT AS file_count,
       (count(*) - count(DISTINCT (source_file, line_no)))::BIGINT AS exact_repeats,
       count(DISTINCT loan_status) > 1 AS status_changed
FROM loan_listings GROUP BY id HAVING count(*) > 1
"""

GRADE_STATE_PORTFOLIO_SQL = """
WITH latest AS (""" + LATEST_LOAN_VERSION_SQL + """),
v AS (
  SELECT grade, addr_state, loan_amnt, loan_status,
         CASE WHEN regexp_matches(regexp_replace(trim(int_rate), '%+$', ''),
                                  '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(trim(int_rate), '%+$', '') AS DOUBLE) / 100 END AS rate
  FROM latest WHERE loan_amnt IS NOT NULL AND NOT isnan(loan_amnt)
)
SELECT grade, addr_state, count(*)::BIGINT AS loan_count,
       CAST(sum(CAST(loan_amnt AS DECIMAL(38,10))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(rate AS DECIMAL(38,10))) AS DOUBLE) / count(rate) AS avg_rate,
       (count(*) FILTER (WHERE lower(trim(loan_status)) LIKE '%charged off'))::DOUBLE / count(*) AS charged_off_share
FROM v GROUP BY grade, addr_state
"""


# ----------------------------------------------------------------------------
# Delivery timing and status reconciliation.

#: Delivery files are named for their quarter, e.g. listings_2016q1_000.csv.
DELIVERY_QUARTER = r"(\d{4})q([1-4])"


def delivery_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: records, records issued in an earlier quarter, and the longest lag.

    The lag is the delivery quarter (from the file name) minus the issue quarter, in
    quarters; records whose issue month does not parse are counted but not lagged.
    """
    raw = _raw(spark, source_dir)
    issued = month_year_date("issue_d")
    d_year = F.regexp_extract("source_file", DELIVERY_QUARTER, 1)
    d_quarter = F.regexp_extract("source_file", DELIVERY_QUARTER, 2)
    lag = (d_year.cast("int") * 4 + d_quarter.cast("int")) - (F.year(issued) * 4 + F.quarter(issued))
    return (
        raw.select(
            "source_file",
            F.when(d_year != "", d_year.cast("int")).alias("delivery_year"),
            F.when(d_quarter != "", d_quarter.cast("int")).alias("delivery_quarter"),
            F.when(d_year != "", lag).alias("_lag"),
        )
        .groupBy("source_file", "delivery_year", "delivery_quarter")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.count_if(F.col("_lag") >= 1).cast("bigint").alias("late_records"),
            F.max("_lag").cast("int").alias("max_lag_quarters"),
        )
    )


def feed_status_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose newest servicing status disagrees with their latest listing.

    Statuses are compared after trimming and lower-casing, so case and padding
    variants of the same status do not count as disagreement. Both sides are
    partially aggregated per loan before the join.
    """
    latest = latest_versions(_raw(spark, source_dir).select("id", "source_file", "line_no", "loan_status"))
    events = read_table(spark, source_dir, loans.STATUS_FEED).where(F.col("event_type") == "status")
    newest = events.groupBy("loan_id").agg(F.max(F.struct("event_time", "event_id", "loan_status")).alias("_e"))
    joined = latest.join(newest, latest["id"] == newest["loan_id"], "inner")
    listed, fed = F.lower(strip_spaces("loan_status")), F.lower(strip_spaces("_e.loan_status"))
    return joined.where(~listed.eqNullSafe(fed)).select(
        F.col("id").alias("loan_id"),
        F.col("loan_status").alias("listed_status"),
        "source_file",
        F.col("_e.loan_status").alias("feed_status"),
        F.col("_e.event_time").alias("status_time"),
    )


DELIVERY_LAG_PROFILE_SQL = """
WITH r AS (
  SELECT source_file,
         TRY_CAST(regexp_extract(source_file, '([0-9]{4})q([1-4])', 1) AS INTEGER) AS dy,
         TRY_CAST(regexp_extract(source_file, '([0-9]{4})q([1-4])', 2) AS INTEGER) AS dq,
         CASE WHEN regexp_matches(issue_d, '^[A-Za-z]{3}-[0-9]{4}$')
                   AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(substr(issue_d, 1, 3))) > 0
              THEN make_date(CAST(substr(issue_d, 5, 4) AS INTEGER),
                             list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                           lower(substr(issue_d, 1, 3))), 1) END AS d
  FROM loan_listings
)
SELECT source_file, dy AS delivery_year, dq AS delivery_quarter, count(*)::BIGINT AS records,
       (count(*) FILTER (WHERE (dy * 4 + dq) - (year(d) * 4 + quarter(d)) >= 1))::BIGINT AS late_records,
       max((dy * 4 + dq) - (year(d) * 4 + quarter(d)))::INTEGER AS max_lag_quarters
FROM r GROUP BY ALL
"""

FEED_STATUS_RECONCILIATION_SQL = """
WITH listed AS (
  SELECT id, source_file, loan_status FROM loan_listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) = 1
),
newest AS (
  SELECT loan_id, loan_status, event_time FROM loan_status_feed WHERE event_type = 'status'
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT l.id AS loan_id, l.loan_status AS listed_status, l.source_file, n.loan_status AS feed_status,
       n.event_time AS status_time
FROM listed l JOIN newest n ON n.loan_id = l.id
WHERE lower(trim(l.loan_status)) IS DISTINCT FROM lower(trim(n.loan_status))
"""
