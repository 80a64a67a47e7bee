"""Data-quality checks. Each returns a small DataFrame of observed values and verdicts.

Checks are single aggregations (or a union of a few), so they run as partial
aggregates over the data and return one row per check; the caller decides
whether a failed verdict stops the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.rules import Rule
from starmart.operators.profile import present


def flag_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add data_quality_score, has_data_issues and validation_errors from ``rules``.

    score = floor(100 * passed / rules); errors = failed rule names joined by ';'
    (null when none).
    """
    names = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))
    failed = F.size(names)
    errors = F.when(failed > 0, F.array_join(names, ";"))
    return df.withColumns(
        {
            "data_quality_score": F.floor(F.lit(100) * (F.lit(len(rules)) - failed) / F.lit(len(rules))).cast("smallint"),
            "has_data_issues": failed > 0,
            "validation_errors": errors,
        }
    )


def rule_violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """rule_name, checked_rows, violations for every rule (one aggregation pass)."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(r.failed()).alias(f"_v{i}") for i, r in enumerate(rules)])
    structs = [
        F.struct(
            F.lit(r.name).alias("rule_name"),
            F.col("_rows").cast("bigint").alias("checked_rows"),
            F.col(f"_v{i}").cast("bigint").alias("violations"),
        )
        for i, r in enumerate(rules)
    ]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def range_warnings(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """rule_name, violations, warning (violations above 0). Warnings never stop a load."""
    v = rule_violations(df, rules)
    return v.select("rule_name", "violations", (F.col("violations") > 0).alias("warning"))


def rounded_percent(part: str, whole: str) -> Column:
    """100 * part / whole of two count columns as decimal(5,2), rounded half up once; null if whole is 0."""
    hundredths = F.expr(f"({part} * 20000 + {whole}) div (2 * {whole})").cast("decimal(20,0)")
    return F.when(F.col(whole) > 0, hundredths / 100).cast("decimal(5,2)")


def issue_rate(fact: DataFrame, max_pct: float = 5.0) -> DataFrame:
    """Share of rows flagged with issues as decimal(5,2), rounded half up; warn above max_pct."""
    one = fact.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("has_data_issues")).alias("issue_records"),
    )
    return one.select(
        F.col("total_records").cast("bigint"),
        F.col("issue_records").cast("bigint"),
        rounded_percent("issue_records", "total_records").alias("issue_percentage"),
    ).withColumn("warning", F.coalesce(F.col("issue_percentage") > F.lit(max_pct), F.lit(False)))


def _decimal_overflow(c: Column, precision: int, scale: int) -> Column:
    """True when a number, rounded half up to ``scale``, needs more than ``precision`` digits.

    ``try_cast`` to the declared decimal rounds half up and gives null exactly when
    the value does not fit (NaN and infinity included).
    """
    return c.isNotNull() & c.try_cast(f"decimal({precision},{scale})").isNull()


def conformance_errors(clean: DataFrame, id_cols: tuple[str, ...] = ("id", "source_file", "line_no")) -> DataFrame:
    """One row per cleaned row and column whose value does not fit its declared type.

    reason is 'overflow' for numbers and 'too_long' for text (length in characters).
    """
    checks: list[tuple[str, Column, str]] = []
    for name, (p, s) in loans.FACT_DECIMALS.items():
        if name in clean.columns:
            checks.append((name, _decimal_overflow(F.col(name).cast("double"), p, s), "overflow"))
    for name, limit in loans.TEXT_LIMITS.items():
        if name in clean.columns:
            checks.append((name, F.char_length(F.col(name)) > limit, "too_long"))
    keep = [c for c in id_cols if c in clean.columns]
    problems = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(n).alias("column_name"), F.lit(r).alias("reason")))
                for n, cond, r in checks
            ]
        )
    )
    return (
        clean.select(*keep, F.explode(problems).alias("p"))
        .select(*keep, "p.column_name", "p.reason")
    )


def key_violations(table: str, df: DataFrame, unique: list[str], not_null: list[str]) -> DataFrame:
    """Rows (table_name, constraint_type, column_name, violations).

    unique: number of distinct non-null values occurring more than once;
    not_null: number of null rows.
    """
    parts = []
    for c in unique:
        dup = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("violations"))
        )
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("unique").alias("constraint_type"), F.lit(c).alias("column_name"), F.col("violations").cast("bigint")))
    if not_null:
        one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(not_null)])
        structs = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit("not_null").alias("constraint_type"),
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("violations"),
            )
            for i, c in enumerate(not_null)
        ]
        parts.append(one.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_presence(columns: list[str], required: list[str]) -> list[str]:
    """Required names absent from ``columns``, in required order (exact match)."""
    have = set(columns)
    return [r for r in required if r not in have]


def input_contract(df: DataFrame, required: list[str] = loans.REQUIRED_FIELDS) -> DataFrame:
    """row_count, column_count, missing_required, passed."""
    missing_names = required_presence(df.columns, required)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.col("row_count").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(m) for m in missing_names]).cast("array<string>").alias("missing_required"),
    ).withColumn(
        "passed", (F.col("row_count") > 0) & (F.col("column_count") > 0) & (F.size("missing_required") == 0)
    )


def range_coverage(df: DataFrame, column: str, lo: float = 1000, hi: float = 100000, pct: float = 50) -> DataFrame:
    """Share of non-null values inside [lo, hi]; passes when some value is positive and share > pct."""
    c = present(df, column)
    one = df.agg(
        F.count(c).alias("non_null_count"),
        F.count_if(c.between(lo, hi)).alias("in_range_count"),
        F.coalesce(F.max(c > 0), F.lit(False)).alias("any_positive"),
    )
    in_pct = F.try_divide(F.col("in_range_count") * F.lit(100.0), F.col("non_null_count"))
    return one.select(
        F.col("non_null_count").cast("bigint"),
        F.col("in_range_count").cast("bigint"),
        in_pct.alias("in_range_pct"),
        "any_positive",
    ).withColumn("passed", F.col("any_positive") & F.coalesce(F.col("in_range_pct") > pct, F.lit(False)))
