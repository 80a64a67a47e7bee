"""Input profiles and data-quality checks of a refresh, each returning a small report.

Profiles over the raw listings are single aggregations over the scan. Checks of
the built star reuse the star's materialised clean rows and dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.rules import loan_business_rules, loan_range_rules
from starmart.operators import profile as P
from starmart.operators import quality as Q
from starmart.plans.star_build import (
    FULL_STAR_SQL,
    LEAN_STAR_SQL,
    LISTING_NULLS_CTE,
    LISTING_PROFILE_CTE,
    WAREHOUSE_KEYS,
    LeanStar,
    key_violations_of,
    load_full_star,
    load_lean_star,
    missing_sql,
    write_full_star,
)
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse


class StopRun(RuntimeError):
    """A stopping check failed; nothing was written."""


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, loans.LISTINGS)


# ---------------------------------------------------------------- raw profiles


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.null_profile(_raw(spark, source_dir))


def column_pruning_plan(
    spark: SparkSession, source_dir: str, max_null_pct: float = 30.0, max_null_count: int | None = 26
) -> DataFrame:
    """Which columns the two pruning rules keep (the same decision the refresh makes)."""
    prof = P.null_profile(_raw(spark, source_dir))
    by_pct = F.coalesce(F.col("null_pct") <= max_null_pct, F.lit(True))
    by_count = F.lit(True) if max_null_count is None else F.col("null_count") <= max_null_count
    return prof.select(
        "column_name",
        "position",
        "null_count",
        "null_pct",
        by_pct.alias("kept_by_pct"),
        by_count.alias("kept_by_count"),
        (by_pct & by_count).alias("kept"),
    )


def distinct_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.distinct_value_counts(_raw(spark, source_dir))


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.approx_column_cardinality(_raw(spark, source_dir))


def size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.size_profile(_raw(spark, source_dir))


def loan_amount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.numeric_summary(_raw(spark, source_dir), "loan_amnt")


def critical_missing(spark: SparkSession, source_dir: str, pct: float = 50.0, show: int = 5) -> DataFrame:
    """The first ``show`` columns (by position, not by severity) more than ``pct`` percent null."""
    prof = P.null_profile(_raw(spark, source_dir))
    return prof.where(F.col("null_pct") > pct).orderBy("position").limit(show).select("column_name", "position", "null_pct")


def usable_columns(spark: SparkSession, source_dir: str, max_pct: float = 30.0, more_than: int = 5) -> DataFrame:
    prof = P.null_profile(_raw(spark, source_dir))
    return prof.agg(F.count_if(F.col("null_pct") <= max_pct).cast("int").alias("usable_count")).withColumn(
        "passed", F.col("usable_count") > more_than
    )


def input_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.input_contract(_raw(spark, source_dir))


def range_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.range_coverage(_raw(spark, source_dir), "loan_amnt", 1000, 100000, 50)


# ---------------------------------------------------------------- dry run


def dry_run_report(raw: DataFrame, critical_pct: float = 50.0, limit_mb: float = 500.0) -> DataFrame:
    """One aggregation pass: row count, null counts and logical bytes of every column.

    Rows: 'rows', 'columns', 'required:NAME', 'missing:NAME' (only columns more than
    ``critical_pct`` percent null) and 'size_mb'.
    """
    names = raw.columns
    spark = raw.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, n in enumerate(names):
        aggs.append(F.count_if(P.missing(raw, n)).alias(f"_n{i}"))
        if raw.schema[n].dataType.simpleString() == "string":
            aggs.append(F.coalesce(F.sum(F.octet_length(F.col(n))), F.lit(0)).alias(f"_b{i}"))
        else:
            aggs.append((F.count(F.col(n)) * 8).alias(f"_b{i}"))
    one = raw.agg(*aggs)
    rows = F.col("_rows").cast("double")
    size_mb = sum((F.col(f"_b{i}") for i in range(len(names))), F.lit(0)).cast("double") / (1024.0 * 1024.0)
    present = set(names)

    def row(check, subject, observed, passed):
        return F.struct(
            F.lit(check).alias("check"),
            F.lit(subject).cast("string").alias("subject"),
            observed.cast("double").alias("observed"),
            passed.alias("passed"),
        )

    structs = [
        row("rows", None, rows, rows > 0),
        row("columns", None, F.lit(float(len(names))), F.lit(len(names) > 0)),
    ]
    for r in loans.REQUIRED_FIELDS:
        structs.append(row(f"required:{r}", r, F.lit(1.0 if r in present else 0.0), F.lit(r in present)))
    for i, n in enumerate(names):
        pct = F.try_divide(F.col(f"_n{i}") * F.lit(100.0), rows)
        structs.append(
            F.when(pct > critical_pct, row(f"missing:{n}", n, pct, F.lit(False)))
        )
    structs.append(row("size_mb", None, size_mb, size_mb <= limit_mb))
    report = one.select(F.explode(F.array_compact(F.array(*structs))).alias("r")).select("r.*")
    return report


STOPPING_CHECKS = ("rows", "columns", "required:")


def stopping_failures(report: DataFrame) -> list[str]:
    """Names of failed checks that must stop a load (a handful of rows reach the driver)."""
    cond = F.lit(False)
    for prefix in STOPPING_CHECKS:
        cond = cond | F.col("check").startswith(prefix)
    return [r["check"] for r in report.where(cond & ~F.col("passed")).select("check").collect()]


def loan_dry_run(spark: SparkSession, source_dir: str, stop: bool = True) -> DataFrame:
    """Check the raw listings before a load and write nothing; fail on a stopping check."""
    report = dry_run_report(_raw(spark, source_dir)).cache()
    failed = stopping_failures(report)
    if stop and failed:
        raise StopRun(f"input validation failed: {', '.join(failed)}")
    return report


# ---------------------------------------------------------------- checks of the built star


def retention_rate(spark: SparkSession, source_dir: str, min_pct: float = 10.0) -> DataFrame:
    star = load_lean_star(spark, source_dir)
    return retention_of(star, min_pct)


def retention_of(star: LeanStar, min_pct: float = 10.0) -> DataFrame:
    spark = star.fact.sparkSession
    raw_rows, clean_rows = star.clean.raw_rows, star.clean.clean_row_count
    pct = 100.0 * clean_rows / raw_rows if raw_rows else None
    return spark.createDataFrame(
        [(raw_rows, clean_rows, pct, pct is not None and pct >= min_pct)],
        "raw_rows bigint, clean_rows bigint, retained_pct double, passed boolean",
    )


def dimension_cardinality_of(star: LeanStar) -> DataFrame:
    """Dimension rows against distinct source values, from two small aggregations."""
    keys = ("home_ownership", "loan_status", "issue_d")
    source = star.clean.rows.agg(*[F.count_distinct(F.col(k)).alias(k) for k in keys]).first()
    dims = {"home_ownership": star.ownership_dim, "loan_status": star.status_dim, "issue_d": star.date_dim}
    rows = []
    for k in keys:
        n = dims[k].count()
        rows.append((k, n, int(source[k]), n == int(source[k])))
    return star.fact.sparkSession.createDataFrame(
        rows, "dimension string, dimension_rows bigint, source_distinct bigint, passed boolean"
    )


def dimension_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_cardinality_of(load_lean_star(spark, source_dir))


def fact_integrity_of(star: LeanStar) -> DataFrame:
    prepared = star.clean.clean_row_count
    return star.fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in ("home_ownership_id", "loan_status_id", "issue_d_id")],
    ).select(
        F.lit(prepared).cast("bigint").alias("prepared_rows"),
        F.col("fact_rows").cast("bigint"),
        F.col("null_home_ownership_id").cast("bigint"),
        F.col("null_loan_status_id").cast("bigint"),
        F.col("null_issue_d_id").cast("bigint"),
    ).withColumn(
        "passed",
        (F.col("fact_rows") == F.col("prepared_rows"))
        & (F.col("null_home_ownership_id") == 0)
        & (F.col("null_loan_status_id") == 0)
        & (F.col("null_issue_d_id") == 0),
    )


def fact_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_integrity_of(load_lean_star(spark, source_dir))


def business_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_violations(load_full_star(spark, source_dir, numbered=False).fact, loan_business_rules())


def range_rule_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.range_warnings(load_full_star(spark, source_dir, numbered=False).fact, loan_range_rules())


def issue_rate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.issue_rate(load_full_star(spark, source_dir, numbered=False).fact)


def schema_conformance_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean values that do not fit the declared warehouse types and lengths."""
    star = load_lean_star(spark, source_dir)
    return Q.conformance_errors(star.clean.rows)


def key_constraint_violations(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Constraint violations of the four stored tables of a full build, which is written without checking its keys."""
    wh = warehouse or Warehouse(spark, database=loans.FULL_DATABASE)
    stored = write_full_star(wh, load_full_star(spark, source_dir, batch_id=wh.run), check_keys=False)
    return key_violations_of(
        {
            "home_ownership_dim": stored.ownership_dim,
            "loan_status_dim": stored.status_dim,
            "issue_d_dim": stored.date_dim,
            "loans_fact": stored.fact,
        }
    )


def fact_checks(fact: DataFrame, max_issue_pct: float = 5.0) -> DataFrame:
    """Business rules, range rules and the issue rate of the fact from one aggregation pass.

    Rows (check_name, observed, passed): 'rule:NAME' and 'range:NAME' with their
    violations (pass at 0), and 'issue_rate' with the rounded percentage of
    flagged rows (passes unless it exceeds ``max_issue_pct``; an empty fact passes).
    """
    rules = [("rule:", r) for r in loan_business_rules()] + [("range:", r) for r in loan_range_rules()]
    one = fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("has_data_issues")).alias("_issues"),
        *[F.count_if(r.failed()).alias(f"_v{i}") for i, (_, r) in enumerate(rules)],
    )
    pct = Q.rounded_percent("_issues", "_rows")
    structs = [
        F.struct(
            F.lit(prefix + r.name).alias("check_name"),
            F.col(f"_v{i}").cast("double").alias("observed"),
            (F.col(f"_v{i}") == 0).alias("passed"),
        )
        for i, (prefix, r) in enumerate(rules)
    ] + [
        F.struct(
            F.lit("issue_rate").alias("check_name"),
            pct.cast("double").alias("observed"),
            (~F.coalesce(pct > F.lit(max_issue_pct), F.lit(False))).alias("passed"),
        )
    ]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check's observed value and verdict in one report."""
    raw = _raw(spark, source_dir)
    full = load_full_star(spark, source_dir, numbered=False)
    lean = full.lean

    def rows(df: DataFrame, name: Column, observed: str, passed) -> DataFrame:
        return df.select(name.alias("check_name"), F.col(observed).cast("double").alias("observed"), passed.alias("passed"))

    prof = P.null_profile(raw)
    usable = prof.agg(F.count_if(F.col("null_pct") <= 30).alias("usable_count")).withColumn(
        "passed", F.col("usable_count") > 5
    )
    parts = [
        rows(usable, F.lit("usable_columns"), "usable_count", F.col("passed")),
        rows(Q.range_coverage(raw, "loan_amnt"), F.lit("range_coverage"), "in_range_pct", F.col("passed")),
        rows(retention_of(lean), F.lit("retention_rate"), "retained_pct", F.col("passed")),
        rows(
            dimension_cardinality_of(lean),
            F.concat(F.lit("dimension_cardinality:"), F.col("dimension")),
            "dimension_rows",
            F.col("passed"),
        ),
        rows(fact_integrity_of(lean), F.lit("fact_integrity"), "fact_rows", F.col("passed")),
        fact_checks(full.fact),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def orphan_fact_keys(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored fact rows whose non-null dimension id has no dimension row (empty when consistent)."""
    from starmart.operators.star import orphan_keys

    wh = warehouse or Warehouse(spark, database=loans.FULL_DATABASE)
    stored = write_full_star(wh, load_full_star(spark, source_dir, batch_id=wh.run))
    return orphan_keys(
        stored.fact,
        [
            (stored.ownership_dim, "home_ownership_id"),
            (stored.status_dim, "loan_status_id"),
            (stored.date_dim, "issue_d_id"),
        ],
    )


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the checks return, for tests.

_PCT = "null_count * 100.0::DOUBLE / _rows"

NULL_PROFILE_SQL = "WITH " + LISTING_NULLS_CTE + ", " + LISTING_PROFILE_CTE + f"""
SELECT column_name, position::INTEGER AS position, null_count::BIGINT AS null_count, {_PCT} AS null_pct FROM profile
"""

COLUMN_PRUNING_PLAN_SQL = "WITH " + LISTING_NULLS_CTE + ", " + LISTING_PROFILE_CTE + f"""
SELECT column_name, position::INTEGER AS position, null_count::BIGINT AS null_count, {_PCT} AS null_pct,
       {_PCT} <= 30 AS kept_by_pct, null_count <= 26 AS kept_by_count, ({_PCT} <= 30 AND null_count <= 26) AS kept
FROM profile
"""

CRITICAL_MISSING_SQL = "WITH " + LISTING_NULLS_CTE + ", " + LISTING_PROFILE_CTE + f"""
SELECT column_name, position::INTEGER AS position, {_PCT} AS null_pct FROM profile
WHERE {_PCT} > 50 ORDER BY position LIMIT 5
"""

USABLE_COLUMNS_SQL = "WITH " + LISTING_NULLS_CTE + ", " + LISTING_PROFILE_CTE + f"""
SELECT (count(*) FILTER (WHERE {_PCT} <= 30))::INTEGER AS usable_count,
       count(*) FILTER (WHERE {_PCT} <= 30) > 5 AS passed
FROM profile
"""


def _per_column_sql(expr) -> str:
    """One row per listing column from one aggregate per column (``expr(name, floating)``)."""
    aggs = ", ".join(f'{expr(n, f)} AS "v_{n}"' for n, f in loans.LISTING_COLUMNS)
    rows = " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, \"v_{n}\" AS v FROM agg" for n, _ in loans.LISTING_COLUMNS
    )
    return f"WITH agg AS (SELECT {aggs} FROM loan_listings), cols AS ({rows})"


def _distinct(n: str, floating: bool) -> str:
    q = f'"{n}"'
    return f"count(DISTINCT CASE WHEN NOT {missing_sql(n, floating)} THEN {q} END)"


DISTINCT_VALUE_COUNTS_SQL = _per_column_sql(_distinct) + """
SELECT column_name, v::BIGINT AS distinct_count FROM cols
"""


def _bytes(n: str, floating: bool) -> str:
    q = f'"{n}"'
    types = dict(loans.LISTING_COLUMNS)
    text = n not in ("id", "member_id", "line_no") and not types[n]
    return f"coalesce(sum(strlen({q})), 0)" if text else f"8 * count({q})"


SIZE_PROFILE_SQL = _per_column_sql(_bytes) + """
SELECT column_name, v::BIGINT AS logical_bytes, v::DOUBLE / sum(v) OVER () AS share FROM cols
"""

LOAN_AMOUNT_SUMMARY_SQL = """
WITH v AS (SELECT CASE WHEN NOT isnan(loan_amnt) THEN loan_amnt END AS x FROM loan_listings)
SELECT count(x)::BIGINT AS non_null_count, (count(*) FILTER (WHERE x > 0))::BIGINT AS positive_count,
       min(x)::DOUBLE AS min_amount, max(x)::DOUBLE AS max_amount,
       CAST(sum(CAST(x AS DECIMAL(38,10))) AS DOUBLE) / count(x) AS mean_amount
FROM v
"""

INPUT_CONTRACT_SQL = """
SELECT count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM (DESCRIBE loan_listings))::INTEGER AS column_count,
       []::VARCHAR[] AS missing_required,
       count(*) > 0 AS passed
FROM loan_listings
"""

RANGE_COVERAGE_SQL = """
WITH v AS (SELECT CASE WHEN NOT isnan(loan_amnt) THEN loan_amnt END AS x FROM loan_listings),
a AS (SELECT count(x) AS n, count(*) FILTER (WHERE x BETWEEN 1000 AND 100000) AS k,
             coalesce(bool_or(x > 0), false) AS pos FROM v)
SELECT n::BIGINT AS non_null_count, k::BIGINT AS in_range_count,
       CASE WHEN n > 0 THEN k * 100.0::DOUBLE / n END AS in_range_pct, pos AS any_positive,
       pos AND coalesce(k * 100.0::DOUBLE / n > 50, false) AS passed
FROM a
"""

RETENTION_RATE_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT (SELECT count(*) FROM loan_listings)::BIGINT AS raw_rows, count(*)::BIGINT AS clean_rows,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM loan_listings) AS retained_pct,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM loan_listings) >= 10 AS passed
FROM parsed
"""

DIMENSION_CARDINALITY_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT 'home_ownership' AS dimension, (SELECT count(*) FROM own_dim)::BIGINT AS dimension_rows,
       count(DISTINCT home_ownership)::BIGINT AS source_distinct,
       (SELECT count(*) FROM own_dim) = count(DISTINCT home_ownership) AS passed FROM parsed
UNION ALL
SELECT 'loan_status', (SELECT count(*) FROM status_dim), count(DISTINCT loan_status),
       (SELECT count(*) FROM status_dim) = count(DISTINCT loan_status) FROM parsed
UNION ALL
SELECT 'issue_d', (SELECT count(*) FROM date_dim), count(DISTINCT issue_date),
       (SELECT count(*) FROM date_dim) = count(DISTINCT issue_date) FROM parsed
"""

FACT_INTEGRITY_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT (SELECT count(*) FROM parsed)::BIGINT AS prepared_rows, count(*)::BIGINT AS fact_rows,
       (count(*) FILTER (WHERE home_ownership_id IS NULL))::BIGINT AS null_home_ownership_id,
       (count(*) FILTER (WHERE loan_status_id IS NULL))::BIGINT AS null_loan_status_id,
       (count(*) FILTER (WHERE issue_d_id IS NULL))::BIGINT AS null_issue_d_id,
       count(*) = (SELECT count(*) FROM parsed) AND count(*) FILTER (WHERE home_ownership_id IS NULL
         OR loan_status_id IS NULL OR issue_d_id IS NULL) = 0 AS passed
FROM fact
"""

#: (rule name, SQL condition for a definite violation) in declared order.
_RULES = [
    ("loan_positive", "loan_amnt <= 0"),
    ("funded_positive", "funded_amnt <= 0"),
    ("funded_within_loan", "funded_amnt > loan_amnt"),
    ("rate_in_unit_range", "(int_rate < 0 OR int_rate > 1)"),
    ("installment_positive", "installment <= 0"),
]
_RANGES = [
    ("loan_amount_range", "NOT (loan_amnt BETWEEN 1000 AND 100000)"),
    ("interest_rate_range", "NOT (int_rate BETWEEN 0.01 AND 0.50)"),
    ("funding_ratio_max", "funding_ratio > 1.0"),
]

BUSINESS_RULE_VIOLATIONS_SQL = "WITH " + FULL_STAR_SQL + "\n" + " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, count(*)::BIGINT AS checked_rows, "
    f"(count(*) FILTER (WHERE {cond}))::BIGINT AS violations FROM typed_fact"
    for name, cond in _RULES
)

RANGE_RULE_WARNINGS_SQL = "WITH " + FULL_STAR_SQL + "\n" + " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, (count(*) FILTER (WHERE {cond}))::BIGINT AS violations, "
    f"count(*) FILTER (WHERE {cond}) > 0 AS warning FROM typed_fact"
    for name, cond in _RANGES
)

_ISSUE = " OR ".join(f"coalesce({cond}, false)" for _, cond in _RULES)

ISSUE_RATE_REPORT_SQL = "WITH " + FULL_STAR_SQL + f""",
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE {_ISSUE}) AS issues FROM typed_fact)
SELECT total::BIGINT AS total_records, issues::BIGINT AS issue_records,
       CASE WHEN total > 0 THEN round(issues * 100.0 / total, 2) END::DECIMAL(5,2) AS issue_percentage,
       coalesce(round(issues * 100.0 / total, 2) > 5, false) AS warning
FROM a
"""

SCHEMA_CONFORMANCE_ERRORS_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT id, source_file, line_no, column_name, reason FROM (
  SELECT id, source_file, line_no, 'loan_amnt' AS column_name, 'overflow' AS reason, _ord FROM parsed
    WHERE TRY_CAST(loan_amnt AS DECIMAL(18,2)) IS NULL
  UNION ALL SELECT id, source_file, line_no, 'funded_amnt', 'overflow', _ord FROM parsed
    WHERE TRY_CAST(funded_amnt AS DECIMAL(18,2)) IS NULL
  UNION ALL SELECT id, source_file, line_no, 'installment', 'overflow', _ord FROM parsed
    WHERE TRY_CAST(installment AS DECIMAL(18,2)) IS NULL
  UNION ALL SELECT id, source_file, line_no, 'int_rate', 'overflow', _ord FROM parsed
    WHERE rate IS NOT NULL AND TRY_CAST(rate AS DECIMAL(8,6)) IS NULL
  UNION ALL SELECT id, source_file, line_no, 'term', 'too_long', _ord FROM parsed WHERE length(term) > 20
  UNION ALL SELECT id, source_file, line_no, 'application_type', 'too_long', _ord FROM parsed
    WHERE length(application_type) > 50
  UNION ALL SELECT id, source_file, line_no, 'home_ownership', 'too_long', _ord FROM parsed
    WHERE length(home_ownership) > 50
  UNION ALL SELECT id, source_file, line_no, 'loan_status', 'too_long', _ord FROM parsed
    WHERE length(loan_status) > 50
)
"""

ORPHAN_FACT_KEYS_SQL = "WITH " + FULL_STAR_SQL + """
SELECT loan_fact_id::BIGINT AS loan_fact_id, 'home_ownership_id' AS key_name, home_ownership_id::BIGINT AS key_value
FROM typed_fact WHERE home_ownership_id IS NOT NULL AND home_ownership_id NOT IN (SELECT home_ownership_id FROM own_dim)
UNION ALL
SELECT loan_fact_id, 'loan_status_id', loan_status_id FROM typed_fact
WHERE loan_status_id IS NOT NULL AND loan_status_id NOT IN (SELECT loan_status_id FROM status_dim)
UNION ALL
SELECT loan_fact_id, 'issue_d_id', issue_d_id FROM typed_fact
WHERE issue_d_id IS NOT NULL AND issue_d_id NOT IN (SELECT issue_d_id FROM date_dim)
"""


def _total_bytes_sql() -> str:
    return " + ".join(_bytes(n, f) for n, f in loans.LISTING_COLUMNS)


#: The dry-run report: row and column counts, required fields, critically sparse columns, logical size.
LOAN_DRY_RUN_SQL = "WITH " + LISTING_NULLS_CTE + ", " + LISTING_PROFILE_CTE + """,
cols AS (SELECT column_name FROM (DESCRIBE loan_listings)),
size AS (SELECT (""" + _total_bytes_sql() + """) / 1048576.0 AS mb FROM loan_listings)
SELECT 'rows' AS "check", NULL::VARCHAR AS subject, _rows::DOUBLE AS observed, _rows > 0 AS passed FROM nulls
UNION ALL SELECT 'columns', NULL, (SELECT count(*) FROM cols)::DOUBLE, (SELECT count(*) FROM cols) > 0
""" + "".join(
    f"UNION ALL SELECT 'required:{r}', '{r}', (SELECT count(*) FROM cols WHERE column_name = '{r}')::DOUBLE, "
    f"(SELECT count(*) FROM cols WHERE column_name = '{r}') = 1\n"
    for r in loans.REQUIRED_FIELDS
) + """UNION ALL SELECT 'missing:' || column_name, column_name, null_count * 100.0::DOUBLE / _rows, false
  FROM profile WHERE null_count * 100.0::DOUBLE / _rows > 50
UNION ALL SELECT 'size_mb', NULL, mb::DOUBLE, mb <= 500 FROM size
"""


def _key_rows_sql(table: str, source: str, unique: list[str], not_null: list[str]) -> list[str]:
    rows = [
        f"SELECT '{table}' AS table_name, 'unique' AS constraint_type, '{c}' AS column_name, "
        f"(SELECT count(*) FROM (SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))::BIGINT AS violations"
        for c in unique
    ]
    rows += [
        f"SELECT '{table}', 'not_null', '{c}', (SELECT count(*) FROM {source} WHERE {c} IS NULL)::BIGINT" for c in not_null
    ]
    return rows


#: Declared key constraints checked over the built warehouse tables.
KEY_CONSTRAINT_VIOLATIONS_SQL = "WITH " + FULL_STAR_SQL + """,
date_rows AS (SELECT issue_d_id, issue_d, year(issue_d) AS year, quarter(issue_d) AS quarter,
                     month(issue_d) AS month, day(issue_d) AS day FROM date_dim)
""" + "\nUNION ALL\n".join(
    _key_rows_sql(t, src, unique, not_null)[i]
    for t, src, unique, not_null in [
        (WAREHOUSE_KEYS[0][0], "own_dim", WAREHOUSE_KEYS[0][1], WAREHOUSE_KEYS[0][2]),
        (WAREHOUSE_KEYS[1][0], "status_dim", WAREHOUSE_KEYS[1][1], WAREHOUSE_KEYS[1][2]),
        (WAREHOUSE_KEYS[2][0], "date_rows", WAREHOUSE_KEYS[2][1], WAREHOUSE_KEYS[2][2]),
        (WAREHOUSE_KEYS[3][0], "typed_fact", WAREHOUSE_KEYS[3][1], WAREHOUSE_KEYS[3][2]),
    ]
    for i in range(len(unique) + len(not_null))
)
