"""The loan warehouse: which columns mean what, and the job's default settings.

Only this module (and the plans built on it) knows loan column names; the
operators take names as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

#: Input tables of the loan warehouse, stored as ``<source_dir>/<name>.parquet``.
LISTINGS = "loan_listings"
CSV_LINES = "loan_csv_lines"
STATUS_FEED = "loan_status_feed"
BILLS = "loan_bills"
STATUS_ATTRIBUTES = "status_attributes"
OWNERSHIP_CODES = "ownership_codes"

#: File order of loan records: delivery file name, then position in the file.
FILE_ORDER = ("source_file", "line_no")

#: The nine fields the warehouse needs, in their declared order.
REQUIRED_FIELDS = [
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "installment",
    "home_ownership",
    "loan_status",
    "issue_d",
    "application_type",
]

#: Columns of the lean fact, in order, before the three dimension ids.
FACT_MEASURES = ["application_type", "loan_amnt", "funded_amnt", "term", "int_rate", "installment"]

#: (natural key, id column, dimension table) of the three dimensions.
CATEGORY_DIMENSIONS = [
    ("home_ownership", "home_ownership_id", "home_ownership_dim"),
    ("loan_status", "loan_status_id", "loan_status_dim"),
]
DATE_DIMENSION = ("issue_d", "issue_d_id", "issue_d_dim")
FACT_TABLE = "loans_fact"
#: Databases of the lean star and of the declared full warehouse; their tables have the same names.
LEAN_DATABASE = "loan_star"
FULL_DATABASE = "loan_warehouse"
STAR_TABLES = ["home_ownership_dim", "loan_status_dim", "issue_d_dim", "loans_fact"]

#: Columns of the delivered listings table and whether each is floating point
#: (where NaN counts as missing), in table order.
LISTING_COLUMNS = [
    ("id", False),
    ("member_id", False),
    ("source_file", False),
    ("line_no", False),
    ("loan_amnt", True),
    ("funded_amnt", True),
    ("funded_amnt_inv", True),
    ("term", False),
    ("int_rate", False),
    ("installment", True),
    ("grade", False),
    ("sub_grade", False),
    ("emp_title", False),
    ("emp_length", False),
    ("home_ownership", False),
    ("annual_inc", True),
    ("verification_status", False),
    ("issue_d", False),
    ("loan_status", False),
    ("pymnt_plan", False),
    ("purpose", False),
    ("title", False),
    ("desc", False),
    ("zip_code", False),
    ("addr_state", False),
    ("dti", True),
    ("delinq_2yrs", True),
    ("earliest_cr_line", False),
    ("revol_util", False),
    ("mths_since_last_delinq", True),
    ("mths_since_last_record", True),
    ("next_pymnt_d", False),
    ("last_pymnt_d", False),
    ("application_type", False),
    ("annual_inc_joint", True),
    ("dti_joint", True),
    ("settlement_status", False),
]

#: Texts that the delivered CSV files use for a missing value (compared exactly).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

#: Columns of a parsed CSV record, in output order.
CSV_RECORD_COLUMNS = [
    "id",
    "member_id",
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "installment",
    "grade",
    "emp_title",
    "home_ownership",
    "annual_inc",
    "issue_d",
    "loan_status",
    "application_type",
    "revol_util",
    "listed_d",
    "created_at",
    "desc",
    "sec_app_fico",
]

#: Declared types of parsed CSV records (columns not listed stay text).
CSV_RECORD_TYPES = {
    "id": "bigint",
    "member_id": "bigint",
    "loan_amnt": "double",
    "funded_amnt": "double",
    "installment": "double",
    "annual_inc": "double",
    "listed_d": "date",
    "created_at": "timestamp_ntz",
    "sec_app_fico": "bigint",
}


@dataclass(frozen=True)
class RefreshSpec:
    """Settings of a full refresh.

    ``max_null_pct``: keep columns at most this percent null.
    ``max_null_count``: of those, keep columns with at most this many nulls
    (``None`` turns the absolute rule off).
    ``date_formats``: the datetime pattern of each date text.
    ``number_marks``: the mark at the end of a number's text, and its divisor.
    """

    max_null_pct: float = 30.0
    max_null_count: int | None = 26
    order: tuple[str, ...] = FILE_ORDER
    date_formats: dict[str, str] = field(default_factory=lambda: {"issue_d": "MMM-yyyy"})
    number_marks: dict[str, tuple[str, float]] = field(default_factory=lambda: {"int_rate": ("%", 100.0)})
    measures: tuple[str, ...] = tuple(FACT_MEASURES)
    dimension_start: int = 0
    fact_start: int = 1
    batch_source: str = "ETL_PIPELINE"
    extra: dict = field(default_factory=dict)


#: Declared warehouse types of the full fact, used to type and validate values.
FACT_DECIMALS = {
    "loan_amnt": (18, 2),
    "funded_amnt": (18, 2),
    "installment": (18, 2),
    "int_rate": (8, 6),
}
TEXT_LIMITS = {"term": 20, "application_type": 50, "home_ownership": 50, "loan_status": 50}
