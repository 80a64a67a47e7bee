"""The declared warehouse, its checks and the operational jobs."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions.rules import loan_business_rules
from starmart.operators import quality as Q
from starmart.plans import checks, refresh
from starmart.plans.star_build import load_full_star
from starmart.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, small, scratch):
    wh = Warehouse(spark, scratch + "/wh-ops", "ops_test")
    fact = refresh.warehouse_full_build(spark, small, wh, as_of=datetime.datetime(2024, 1, 2, 3, 4, 5))
    return wh, fact


def test_full_fact_schema_and_identity(built):
    wh, fact = built
    types = dict(fact.dtypes)
    assert types["loan_fact_id"] == "bigint" and types["loan_amnt"] == "decimal(18,2)"
    assert types["int_rate"] == "decimal(8,6)" and types["funding_ratio"] == "decimal(38,20)"
    assert types["annual_payment_amount"] == "decimal(21,2)" and types["data_quality_score"] == "smallint"
    ids = [r[0] for r in fact.select("loan_fact_id").orderBy("loan_fact_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    assert fact.where(F.col("data_source") != "ETL_PIPELINE").count() == 0
    assert fact.select("etl_batch_id").distinct().count() == 1
    assert fact.where(F.col("created_date") != F.lit(datetime.datetime(2024, 1, 2, 3, 4, 5))).count() == 0


def test_keys_hold_on_stored_tables(built):
    wh, _ = built
    tables = {t: wh.read(t) for t in ["home_ownership_dim", "loan_status_dim", "issue_d_dim", "loans_fact"]}
    assert checks.key_violations_of(tables).where("violations > 0").count() == 0


def test_flags_follow_rules(built):
    _, fact = built
    bad = fact.where(
        (F.col("has_data_issues") != (F.col("validation_errors").isNotNull()))
        | (F.col("data_quality_score") > 100)
        | (F.col("data_quality_score") < 0)
    )
    assert bad.count() == 0


def test_dirty_fact_is_caught(spark, built):
    # Made-up corruption of a copy of the fact, one kind per remainder of the id.
    _, fact = built
    k = F.col("loan_fact_id") % 100
    dirty = fact.withColumns(
        {
            "loan_amnt": F.when(k == 1, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("loan_amnt")),
            "funded_amnt": F.when(k == 2, F.lit(0).cast("decimal(18,2)"))
            .when(k == 3, (F.col("loan_amnt") + 1).cast("decimal(18,2)"))
            .otherwise(F.col("funded_amnt")),
            "int_rate": F.when(k == 4, F.lit(1.5).cast("decimal(8,6)"))
            .when(k == 5, F.lit(-0.01).cast("decimal(8,6)"))
            .otherwise(F.col("int_rate")),
            "installment": F.when(k == 6, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("installment")),
        }
    )
    n = {r["rule_name"]: r["violations"] for r in Q.rule_violations(dirty, loan_business_rules()).collect()}
    for rule, rem in [("loan_positive", 1), ("funded_positive", 2), ("rate_in_unit_range", 4), ("installment_positive", 6)]:
        assert n[rule] >= dirty.where(k == rem).count()
    assert n["funded_within_loan"] >= dirty.where(k == 3).count()
    flagged = Q.issue_rate(
        Q.flag_rows(dirty.drop("data_quality_score", "has_data_issues", "validation_errors"), loan_business_rules())
    ).first()
    assert flagged["issue_records"] >= dirty.where(k.between(1, 6)).count()


def test_issue_rate_thresholds(spark):
    def rate(issues, total):
        rows = [(i < issues,) for i in range(total)]
        return Q.issue_rate(spark.createDataFrame(rows, "has_data_issues boolean")).first()

    r = rate(5004, 100000)
    assert str(r["issue_percentage"]) == "5.00" and r["warning"] is False
    r = rate(501, 10000)
    assert str(r["issue_percentage"]) == "5.01" and r["warning"] is True
    empty = Q.issue_rate(spark.createDataFrame([], "has_data_issues boolean")).first()
    assert empty["issue_percentage"] is None and empty["warning"] is False


def test_dry_run_stops_on_missing_field(spark, small, scratch, tmp_path):
    raw = spark.read.parquet(f"{small}/loan_listings.parquet").drop("issue_d")
    report = {r["check"]: r for r in checks.dry_run_report(raw).collect()}
    assert report["required:issue_d"]["passed"] is False and report["required:loan_amnt"]["passed"] is True
    assert "issue_d" in "".join(checks.stopping_failures(checks.dry_run_report(raw)))
    full = {r["check"]: r for r in checks.loan_dry_run(spark, small).collect()}
    assert all(not r["passed"] for c, r in full.items() if c.startswith("missing:"))
    assert all(r["observed"] > 50 for c, r in full.items() if c.startswith("missing:"))


def test_quality_scorecard_collects_every_check(spark, small):
    card = {r["check_name"]: r for r in checks.quality_scorecard(spark, small).collect()}
    assert {"usable_columns", "range_coverage", "retention_rate", "fact_integrity", "issue_rate"} <= set(card)
    assert {f"rule:{r.name}" for r in loan_business_rules()} <= set(card)
    assert card["fact_integrity"]["passed"] is True


def test_scorecard_fact_checks_equal_the_separate_checks(spark, small):
    from starmart.functions.rules import loan_range_rules

    full = load_full_star(spark, small).fact
    card = {r["check_name"]: (r["observed"], r["passed"]) for r in checks.fact_checks(full).collect()}
    for r in Q.rule_violations(full, loan_business_rules()).collect():
        assert card["rule:" + r["rule_name"]] == (float(r["violations"]), r["violations"] == 0)
    for r in Q.range_warnings(full, loan_range_rules()).collect():
        assert card["range:" + r["rule_name"]] == (float(r["violations"]), r["violations"] == 0)
    rate = Q.issue_rate(full).first()
    assert card["issue_rate"] == (float(rate["issue_percentage"]), not rate["warning"])
