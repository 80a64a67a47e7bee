"""Checks must fail on data that breaks them; strict modes must stop the job."""

import pytest

from starmart import loans
from starmart.operators.star import orphan_keys
from starmart.plans import checks
from starmart.plans.star_build import MissingDimensionField, clean_loans, full_star, lean_star, validate_full_star

SCHEMA = (
    "source_file string, line_no bigint, id bigint, loan_amnt double, funded_amnt double, term string, "
    "int_rate string, installment double, home_ownership string, loan_status string, issue_d string, "
    "application_type string"
)


def _rows(issue="Mar-2016", term=" 36 months", amount=1000.0):
    # Made-up loan rows for the checks below.
    return [
        ("a.csv", i, i, amount, amount, term, " 10.00%", 30.0, "RENT", "Current", issue, "Individual") for i in range(1, 4)
    ]


def test_unparsable_issue_month_fails_the_refresh(spark):
    df = spark.createDataFrame(_rows(issue="2016-03"), SCHEMA)
    with pytest.raises(Exception, match="unparsable issue_d"):
        clean_loans(df).rows.collect()


def test_lost_dimension_field_fails_the_refresh(spark):
    rows = [r[:8] + (None,) + r[9:] for r in _rows()]
    df = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(MissingDimensionField):
        clean_loans(df)


def test_too_long_text_and_overflow_stop_the_full_build(spark):
    rows = _rows(term="x" * 21, amount=1e17)
    df = spark.createDataFrame(rows, SCHEMA)
    star = full_star(
        lean_star(clean_loans(df, loans.RefreshSpec(max_null_count=None))),
        spark.createDataFrame([], "loan_status string, loan_status_desc string, status_category string, is_performing boolean"),
        spark.createDataFrame([], "home_ownership string, home_ownership_desc string"),
    )
    from starmart.operators.quality import conformance_errors

    reasons = {(r["column_name"], r["reason"]) for r in conformance_errors(star.lean.clean.rows).collect()}
    assert ("term", "too_long") in reasons and ("loan_amnt", "overflow") in reasons
    with pytest.raises(ValueError, match="does not fit"):
        validate_full_star(star)


def test_orphans_and_key_violations_are_found(spark):
    dim = spark.createDataFrame([(0, "RENT"), (1, "OWN"), (1, "OWN")], "home_ownership_id int, home_ownership string")
    fact = spark.createDataFrame(
        [(1, 0), (2, 7), (3, None), (3, 1)], "loan_fact_id bigint, home_ownership_id int"
    )
    orphans = [tuple(r) for r in orphan_keys(fact, [(dim.dropDuplicates(), "home_ownership_id")]).collect()]
    assert orphans == [(2, "home_ownership_id", 7)]
    from starmart.operators.quality import key_violations

    v = {(r["constraint_type"], r["column_name"]): r["violations"] for r in key_violations("f", fact, ["loan_fact_id"], ["home_ownership_id"]).collect()}
    assert v == {("unique", "loan_fact_id"): 1, ("not_null", "home_ownership_id"): 1}


def test_range_coverage_boundary(spark):
    # Exactly 50 percent in range fails; one more value in range passes.
    half = spark.createDataFrame([(1000.0,), (100000.0,), (999.0,), (100001.0,)], "loan_amnt double")
    from starmart.operators.quality import range_coverage

    r = range_coverage(half, "loan_amnt").first()
    assert r["in_range_pct"] == 50.0 and r["passed"] is False
    more = half.union(spark.createDataFrame([(5000.0,), (float("nan"),), (None,)], "loan_amnt double"))
    r = range_coverage(more, "loan_amnt").first()
    assert r["non_null_count"] == 5 and r["passed"] is True


def test_dry_run_reports_sparse_columns_only_above_half(spark):
    rows = [(i, None if i < 5 else "x", None if i < 6 else "y") for i in range(10)]
    df = spark.createDataFrame(rows, "k int, half string, most string")
    report = {r["check"] for r in checks.dry_run_report(df).collect()}
    assert "missing:most" in report and "missing:half" not in report
    assert checks.stopping_failures(checks.dry_run_report(df))


def test_strict_month_parsing_raises_but_lenient_gives_null(spark):
    from starmart.functions.text import month_year_date, month_year_date_strict

    df = spark.createDataFrame([("Dec-2015",), ("13-2015",), (None,)], "issue_d string")
    assert [r[0] is None for r in df.select(month_year_date("issue_d")).collect()] == [False, True, True]
    with pytest.raises(Exception, match="unparsable issue_d"):
        df.select(month_year_date_strict("issue_d")).collect()


def test_repeated_fact_key_stops_the_full_build_before_writing(spark):
    from dataclasses import replace

    from starmart.plans.star_build import write_full_star

    star = full_star(
        lean_star(clean_loans(spark.createDataFrame(_rows(), SCHEMA))),
        spark.createDataFrame([], "loan_status string, loan_status_desc string, status_category string, is_performing boolean"),
        spark.createDataFrame([], "home_ownership string, home_ownership_desc string"),
    )
    # No warehouse is given: an attempt to write would fail with another error.
    with pytest.raises(ValueError, match="loans_fact.loan_fact_id breaks unique 3 times"):
        write_full_star(None, replace(star, fact=star.fact.union(star.fact)))


def test_distinct_counts_skip_nulls_and_copy_no_rows(spark):
    from starmart.operators.profile import distinct_value_counts

    df = spark.createDataFrame([(1, 1.0, "", None), (1, float("nan"), "a", None), (2, None, "A", None)], "a int, b double, c string, d string")
    counts = distinct_value_counts(df)
    assert {r[0]: r[1] for r in counts.collect()} == {"a": 2, "b": 1, "c": 3, "d": 0}
    assert "Expand" not in counts._jdf.queryExecution().toString()
