"""Building the loan star schema: lean tables, the declared full tables, and writing them.

Physical shape of a refresh:

* one profiling job (a single partial aggregate over the scan) decides which
  columns survive pruning;
* the cleaned rows -- scan, null filter, parsing, projected to the columns the
  star uses -- are materialised once, so the three dimensions and the fact do
  not each rescan the input;
* each dimension is a grouped ``min`` (map-side partial aggregation, so a hot
  value costs nothing extra) plus the range-partitioned numbering of
  ``operators.keys``;
* the fact looks its ids up in the dimensions, broadcasting each after checking
  its size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.rules import loan_business_rules
from starmart.operators.clean import PruningPlan, drop_null_rows, parse_fields, plan_pruning, select_available
from starmart.operators.quality import conformance_errors, flag_rows, key_violations
from starmart.operators.keys import file_order_key
from starmart.operators.star import build_dimension, date_dimension, enrich_dimension, fact_identity, lookup_keys
from starmart.session import materialize, run_id
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse


#: Column of the cleaned rows holding their file order as one bigint.
ORDER_KEY = "_ord"


class MissingDimensionField(RuntimeError):
    """A field a dimension is built from did not survive cleaning."""


@dataclass
class CleanLoans:
    raw: DataFrame
    plan: PruningPlan
    kept: list[str]
    rows: DataFrame  # cleaned, parsed, projected to the star's columns and file order
    clean_row_count: int

    @property
    def raw_rows(self) -> int:
        return self.plan.rows

    @property
    def raw_columns(self) -> int:
        return len(self.raw.columns)


@dataclass
class LeanStar:
    clean: CleanLoans
    ownership_dim: DataFrame
    status_dim: DataFrame
    date_dim: DataFrame
    fact: DataFrame
    counts: dict = field(default_factory=dict)
    sizes: dict = field(default_factory=dict)  # counted dimension rows by natural key


@dataclass
class FullStar:
    lean: LeanStar
    ownership_dim: DataFrame
    status_dim: DataFrame
    date_dim: DataFrame
    fact: DataFrame
    batch_id: str = ""


def clean_loans(raw: DataFrame, spec: loans.RefreshSpec = loans.RefreshSpec(), strict: bool = True) -> CleanLoans:
    """Prune sparse columns, drop incomplete rows, parse the date and percent texts."""
    plan = plan_pruning(raw, spec.max_null_pct, spec.max_null_count)
    kept = plan.kept()
    needed = [k for k, _, _ in loans.CATEGORY_DIMENSIONS] + [loans.DATE_DIMENSION[0]]
    lost = [k for k in needed if k not in kept]
    if lost:
        raise MissingDimensionField(f"dimension fields lost to pruning: {', '.join(lost)}")
    for c in spec.order:
        if c not in kept:
            raise MissingDimensionField(f"order column lost to pruning: {c}")
    complete = drop_null_rows(raw.select(*kept))
    parsed = parse_fields(complete, spec.date_formats, spec.number_marks, strict)
    star_cols = [c for c in ("id",) if c in kept] + list(spec.order) + [c for c in loans.REQUIRED_FIELDS if c in kept]
    # One bigint in file order (file rank, then line) serves every later ordering.
    ordered = file_order_key(select_available(parsed, star_cols), spec.order[0], spec.order[1], ORDER_KEY)
    rows = materialize(ordered, stable=True)
    return CleanLoans(raw=raw, plan=plan, kept=kept, rows=rows, clean_row_count=rows.count())


def lean_star(clean: CleanLoans, spec: loans.RefreshSpec = loans.RefreshSpec()) -> LeanStar:
    """The three dimensions (ids from ``spec.dimension_start``) and the lean fact."""
    order = [ORDER_KEY]
    rows = clean.rows
    dims = {}
    for key, id_col, _ in loans.CATEGORY_DIMENSIONS:
        dims[key] = materialize(build_dimension(rows, key, order, id_col, spec.dimension_start), stable=True)
    date_key, date_id, _ = loans.DATE_DIMENSION
    dates = materialize(build_dimension(rows, date_key, order, date_id, spec.dimension_start), stable=True)
    # Counting the cached dimensions proves their size before they are broadcast.
    sizes = {key: dims[key].count() for key in dims}
    sizes[date_key] = dates.count()
    fact = rows
    for key, id_col, _ in loans.CATEGORY_DIMENSIONS:
        fact = lookup_keys(fact, dims[key], key, id_col, rows=sizes[key])
    fact = lookup_keys(fact, dates, date_key, date_id, rows=sizes[date_key])
    fact_cols = [c if c in rows.columns else F.lit(None).cast("string" if c in loans.TEXT_LIMITS else "double").alias(c) for c in spec.measures] + [
        "home_ownership_id",
        "loan_status_id",
        "issue_d_id",
    ]
    return LeanStar(
        clean=clean,
        ownership_dim=dims["home_ownership"],
        status_dim=dims["loan_status"],
        date_dim=date_dimension(dates, date_key, date_id, lean=True),
        fact=fact.select(*fact_cols),
        sizes=sizes,
    )


def load_lean_star(spark: SparkSession, source_dir: str, spec: loans.RefreshSpec = loans.RefreshSpec()) -> LeanStar:
    raw = read_table(spark, source_dir, loans.LISTINGS)
    return lean_star(clean_loans(raw, spec), spec)


def _audit(as_of: datetime, source: str) -> dict:
    created = F.lit(as_of).cast("timestamp_ntz")
    return {
        "created_date": created,
        "updated_date": created,
        "is_active": F.lit(True),
        "data_source": F.lit(source).cast("string"),
    }


def full_star(
    lean: LeanStar,
    status_attributes: DataFrame,
    ownership_codes: DataFrame,
    spec: loans.RefreshSpec = loans.RefreshSpec(),
    as_of: datetime | None = None,
    batch_id: str | None = None,
    numbered: bool = True,
) -> FullStar:
    """The declared warehouse: enriched dimensions, calendar dates, typed fact with flags.

    Reports that don't show ``loan_fact_id`` pass ``numbered=False``, which spares sorting the fact.
    """
    batch = batch_id or run_id()
    as_of = as_of or datetime.now()
    audit = _audit(as_of, spec.batch_source)
    own = enrich_dimension(
        lean.ownership_dim, ownership_codes.select("home_ownership", "home_ownership_desc"), "home_ownership"
    ).select(
        F.col("home_ownership_id").cast("int"),
        "home_ownership",
        F.col("home_ownership_desc").cast("string"),
        *[c.alias(n) for n, c in audit.items()],
    )
    status = enrich_dimension(
        lean.status_dim,
        status_attributes.select("loan_status", "loan_status_desc", "status_category", "is_performing"),
        "loan_status",
    ).select(
        F.col("loan_status_id").cast("int"),
        "loan_status",
        "loan_status_desc",
        "status_category",
        F.col("is_performing").cast("boolean"),
        *[c.alias(n) for n, c in audit.items()],
    )
    dates = date_dimension(lean.date_dim.select("issue_d", "issue_d_id"), "issue_d", "issue_d_id").withColumn(
        "issue_d_id", F.col("issue_d_id").cast("int")
    ).withColumns(audit)

    # Numbering sorts and stores whole rows, so it gets only the columns the fact is made of.
    fact = select_available(lean.clean.rows, [ORDER_KEY, *loans.REQUIRED_FIELDS])
    if numbered:
        fact = fact_identity(fact, [ORDER_KEY], "loan_fact_id", spec.fact_start)
    for key, id_col, _ in loans.CATEGORY_DIMENSIONS:
        dim = lean.ownership_dim if key == "home_ownership" else lean.status_dim
        fact = lookup_keys(fact, dim, key, id_col, rows=lean.sizes.get(key))
    fact = lookup_keys(
        fact, lean.date_dim.select("issue_d", "issue_d_id"), "issue_d", "issue_d_id", rows=lean.sizes.get("issue_d")
    )
    fact = typed_fact(fact, batch, as_of, spec.batch_source)
    return FullStar(lean=lean, ownership_dim=own, status_dim=status, date_dim=dates, fact=fact, batch_id=batch)


def _decimal(name: str) -> F.Column:
    p, s = loans.FACT_DECIMALS[name]
    return F.col(name).cast(f"decimal({p},{s})")


def typed_fact(fact: DataFrame, batch_id: str, as_of: datetime | None = None, source: str = "ETL_PIPELINE") -> DataFrame:
    """Declared decimals (half-up rounding, overflow fails), derived measures, flags, audit."""
    typed = fact.select(
        *[F.col(c).cast("bigint") for c in fact.columns if c == "loan_fact_id"],
        F.col("home_ownership_id").cast("int"),
        F.col("loan_status_id").cast("int"),
        F.col("issue_d_id").cast("int"),
        F.col("application_type").cast("string") if "application_type" in fact.columns else F.lit(None).cast("string").alias("application_type"),
        _decimal("loan_amnt").alias("loan_amnt"),
        _decimal("funded_amnt").alias("funded_amnt"),
        F.col("term").cast("string") if "term" in fact.columns else F.lit(None).cast("string").alias("term"),
        _decimal("int_rate").alias("int_rate"),
        _decimal("installment").alias("installment"),
    )
    typed = typed.withColumns(derived_measures())
    typed = flag_rows(typed, loan_business_rules())
    created = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    return typed.withColumns(
        {
            "created_date": created,
            "updated_date": created,
            "etl_batch_id": F.lit(batch_id).cast("string"),
            "data_source": F.lit(source).cast("string"),
        }
    )


def derived_measures() -> dict:
    """Computed columns of the fact; a zero loan amount gives null ratios."""
    loan = F.col("loan_amnt")
    safe_loan = F.when(loan != 0, loan)
    return {
        "funding_ratio": (F.col("funded_amnt") / safe_loan).cast("decimal(38,20)"),
        "monthly_payment_ratio": (F.col("installment") / safe_loan).cast("decimal(38,20)"),
        "annual_payment_amount": (F.col("installment") * F.lit(12)).cast("decimal(21,2)"),
    }


def load_full_star(
    spark: SparkSession,
    source_dir: str,
    spec: loans.RefreshSpec = loans.RefreshSpec(),
    as_of: datetime | None = None,
    batch_id: str | None = None,
    numbered: bool = True,
) -> FullStar:
    lean = load_lean_star(spark, source_dir, spec)
    return full_star(
        lean,
        read_table(spark, source_dir, loans.STATUS_ATTRIBUTES),
        read_table(spark, source_dir, loans.OWNERSHIP_CODES),
        spec,
        as_of,
        batch_id,
        numbered,
    )


#: Declared keys of the warehouse tables: (table, unique columns, not-null columns).
WAREHOUSE_KEYS = [
    ("home_ownership_dim", ["home_ownership_id", "home_ownership"], ["home_ownership_id", "home_ownership"]),
    ("loan_status_dim", ["loan_status_id", "loan_status"], ["loan_status_id", "loan_status"]),
    (
        "issue_d_dim",
        ["issue_d_id", "issue_d"],
        ["issue_d_id", "issue_d", "year", "quarter", "month", "day"],
    ),
    (
        "loans_fact",
        ["loan_fact_id"],
        [
            "loan_fact_id",
            "home_ownership_id",
            "loan_status_id",
            "issue_d_id",
            "loan_amnt",
            "funded_amnt",
            "int_rate",
            "installment",
        ],
    ),
]


def key_violations_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [key_violations(t, tables[t], unique, not_null) for t, unique, not_null in WAREHOUSE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_keys(star: FullStar) -> None:
    """Fail when a declared key of the four tables has repeated or null values."""
    tables = {
        "home_ownership_dim": star.ownership_dim,
        "loan_status_dim": star.status_dim,
        "issue_d_dim": star.date_dim,
        loans.FACT_TABLE: star.fact,
    }
    broken = key_violations_of(tables).where("violations > 0").collect()
    if broken:
        raise ValueError("; ".join(f"{r['table_name']}.{r['column_name']} breaks {r['constraint_type']} {r['violations']} times" for r in broken))


def validate_full_star(star: FullStar) -> None:
    """Fail before writing when a value does not fit its declared type or length."""
    errors = conformance_errors(star.lean.clean.rows)
    first = errors.limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(
            f"value does not fit the declared type: {r['column_name']} ({r['reason']}) "
            f"at {r['source_file']}:{r['line_no']}"
        )


def write_lean_star(warehouse: Warehouse, star: LeanStar) -> LeanStar:
    """Replace the four lean tables, dimensions first and the fact last."""
    own = warehouse.replace("home_ownership_dim", star.ownership_dim)
    status = warehouse.replace("loan_status_dim", star.status_dim)
    dates = warehouse.replace("issue_d_dim", star.date_dim)
    fact = warehouse.replace(loans.FACT_TABLE, star.fact)
    return LeanStar(star.clean, own, status, dates, fact, star.counts, star.sizes)


def write_full_star(warehouse: Warehouse, star: FullStar, check_keys: bool = True) -> FullStar:
    """Replace the four full tables, the fact last, once their types, lengths and keys are found valid."""
    validate_full_star(star)
    if check_keys:
        validate_keys(star)
    own = warehouse.replace("home_ownership_dim", star.ownership_dim)
    status = warehouse.replace("loan_status_dim", star.status_dim)
    dates = warehouse.replace("issue_d_dim", star.date_dim)
    fact = warehouse.replace(loans.FACT_TABLE, star.fact)
    return FullStar(star.lean, own, status, dates, fact, star.batch_id)


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the lean star holds, used by the
# test suite to check the Spark jobs. Input tables are registered as views under
# their own names. The CTEs below are shared by the reports' expected-result SQL.

#: Clean loan rows: columns at most 30% null and with at most 26 nulls (NaN counts
#: as null) survive; rows with a null in any surviving column are dropped; then
#: issue_d becomes a date, int_rate a fraction, and _ord the file order.
def missing_sql(name: str, floating: bool) -> str:
    quoted = f'"{name}"'
    # NaN is tested on the text form: column statistics never hold NaN, and a
    # plan may otherwise fold isnan() to false from them.
    nan = f"lower(CAST({quoted} AS VARCHAR)) IN ('nan', '-nan')"
    return f"({quoted} IS NULL OR {nan})" if floating else f"({quoted} IS NULL)"


#: One row: the listing row count and every column's missing count (n_<column>).
LISTING_NULLS_CTE = (
    "nulls AS (SELECT count(*) AS _rows, "
    + ", ".join(f'count(*) FILTER (WHERE {missing_sql(n, f)}) AS "n_{n}"' for n, f in loans.LISTING_COLUMNS)
    + " FROM loan_listings)"
)

#: One row: whether the two pruning rules keep each column (k_<column>).
LISTING_KEPT_CTE = (
    "kept AS (SELECT "
    + ", ".join(f'("n_{n}" * 100.0 / _rows <= 30 AND "n_{n}" <= 26) AS "k_{n}"' for n, _ in loans.LISTING_COLUMNS)
    + " FROM nulls)"
)

#: One row per listing column: column_name, position, null_count, rows.
LISTING_PROFILE_CTE = (
    "profile AS ("
    + " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, {i + 1} AS position, \"n_{n}\" AS null_count, _rows FROM nulls"
        for i, (n, _) in enumerate(loans.LISTING_COLUMNS)
    )
    + ")"
)

LISTING_NULLS_SQL = LISTING_NULLS_CTE + ",\n" + LISTING_KEPT_CTE

#: True for rows with no missing value in a kept column.
_COMPLETE_SQL = "NOT (" + " OR ".join(f'("k_{n}" AND {missing_sql(n, f)})' for n, f in loans.LISTING_COLUMNS) + ")"

CLEAN_LOANS_SQL = LISTING_NULLS_SQL + """,
flagged AS (SELECT loan_listings.*, """ + _COMPLETE_SQL + """ AS _complete FROM loan_listings, kept),
parsed AS (
  SELECT src.* EXCLUDE (_complete),
         make_date(CAST(substr(issue_d, 5, 4) AS INTEGER),
                   list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                 lower(substr(issue_d, 1, 3))), 1) AS issue_date,
         CAST(regexp_replace(trim(int_rate), '%+$', '') AS DOUBLE) / 100 AS rate,
         dense_rank() OVER (ORDER BY source_file, line_no) AS _ord
  FROM flagged AS src WHERE _complete
)
"""

#: The three lean dimensions and the lean fact over CLEAN_LOANS_SQL.
LEAN_STAR_SQL = CLEAN_LOANS_SQL + """,
own_dim AS (SELECT home_ownership, row_number() OVER (ORDER BY min(_ord)) - 1 AS home_ownership_id
            FROM parsed GROUP BY home_ownership),
status_dim AS (SELECT loan_status, row_number() OVER (ORDER BY min(_ord)) - 1 AS loan_status_id
               FROM parsed GROUP BY loan_status),
date_dim AS (SELECT issue_date AS issue_d, row_number() OVER (ORDER BY min(_ord)) - 1 AS issue_d_id
             FROM parsed GROUP BY issue_date),
fact AS (
  SELECT p._ord, p.id, p.source_file, p.line_no, p.application_type, p.loan_amnt, p.funded_amnt, p.term,
         p.rate AS int_rate, p.installment, o.home_ownership_id, s.loan_status_id, d.issue_d_id
  FROM parsed p
  LEFT JOIN own_dim o USING (home_ownership)
  LEFT JOIN status_dim s USING (loan_status)
  LEFT JOIN date_dim d ON d.issue_d = p.issue_date
)
"""

LOAN_STAR_REFRESH_SQL = "WITH " + LEAN_STAR_SQL + """
SELECT application_type, loan_amnt, funded_amnt, term, int_rate, installment,
       home_ownership_id::BIGINT AS home_ownership_id, loan_status_id::BIGINT AS loan_status_id,
       issue_d_id::BIGINT AS issue_d_id
FROM fact
"""

#: The declared full fact (decimals, identity key, derived measures) and the star
#: rows joined to the enriched dimensions, over LEAN_STAR_SQL.
FULL_STAR_SQL = LEAN_STAR_SQL + """,
full_fact AS (
  SELECT row_number() OVER (ORDER BY _ord) AS loan_fact_id,
         home_ownership_id, loan_status_id, issue_d_id, application_type,
         CAST(loan_amnt AS DECIMAL(18,2)) AS loan_amnt, CAST(funded_amnt AS DECIMAL(18,2)) AS funded_amnt, term,
         CAST(int_rate AS DECIMAL(8,6)) AS int_rate, CAST(installment AS DECIMAL(18,2)) AS installment,
         id, source_file, line_no
  FROM fact
),
typed_fact AS (
  SELECT *,
         CASE WHEN loan_amnt <> 0 THEN CAST(funded_amnt AS DOUBLE) / CAST(loan_amnt AS DOUBLE) END AS funding_ratio,
         CASE WHEN loan_amnt <> 0 THEN CAST(installment AS DOUBLE) / CAST(loan_amnt AS DOUBLE) END AS monthly_payment_ratio,
         installment * 12 AS annual_payment_amount
  FROM full_fact
),
star_rows AS (
  SELECT f.*, o.home_ownership, c.home_ownership_desc, s.loan_status, a.loan_status_desc, a.status_category,
         a.is_performing, d.issue_d
  FROM typed_fact f
  JOIN own_dim o USING (home_ownership_id)
  JOIN status_dim s USING (loan_status_id)
  JOIN date_dim d USING (issue_d_id)
  LEFT JOIN status_attributes a ON a.loan_status = s.loan_status
  LEFT JOIN ownership_codes c ON c.home_ownership = o.home_ownership
)
"""
