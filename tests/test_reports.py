"""Reports and star slices against expected-result SQL run by DuckDB on the same tables."""

import pytest

from starmart.plans import reports, star_build
from starmart.plans.refresh import loan_star_refresh
from tests.oracle import assert_same_rows

CASES = [
    ("monthly_trends", reports.monthly_trends, reports.MONTHLY_TRENDS_SQL),
    ("latest_trends", reports.latest_trends, reports.LATEST_TRENDS_SQL),
    ("loan_summary", reports.loan_summary, reports.LOAN_SUMMARY_SQL),
    ("summary_for_year", reports.summary_for_year, reports.SUMMARY_FOR_YEAR_SQL),
    ("star_join_rows", reports.star_join_rows, reports.STAR_JOIN_ROWS_SQL),
    ("sample_star", reports.sample_star, reports.SAMPLE_STAR_SQL),
    ("amount_metrics_by_status", reports.amount_metrics_by_status, reports.AMOUNT_METRICS_BY_STATUS_SQL),
    ("rate_metrics_by_term", reports.rate_metrics_by_term, reports.RATE_METRICS_BY_TERM_SQL),
    ("payment_metrics_by_ownership", reports.payment_metrics_by_ownership, reports.PAYMENT_METRICS_BY_OWNERSHIP_SQL),
    ("funding_metrics_by_month", reports.funding_metrics_by_month, reports.FUNDING_METRICS_BY_MONTH_SQL),
    ("performing_rate_by_ownership", reports.performing_rate_by_ownership, reports.PERFORMING_RATE_BY_OWNERSHIP_SQL),
    ("fiscal_quarter_portfolio", reports.fiscal_quarter_portfolio, reports.FISCAL_QUARTER_PORTFOLIO_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, medium, name, query, sql):
    assert_same_rows(query(spark, medium), medium, sql)


def test_loan_star_refresh_matches_sql(spark, medium, scratch):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh-refresh", "refresh_test")
    assert_same_rows(loan_star_refresh(spark, medium, wh), medium, star_build.LOAN_STAR_REFRESH_SQL)


def test_sample_star_is_ordered(spark, medium):
    ids = [r["loan_fact_id"] for r in reports.sample_star(spark, medium).collect()]
    assert ids == sorted(ids) and len(ids) == 5


def test_latest_trends_newest_first(spark, small):
    rows = reports.latest_trends(spark, small).collect()
    keys = [(r["year"], r["month"]) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_summary_for_year_largest_first(spark, small):
    totals = [r["total_loan_amount"] for r in reports.summary_for_year(spark, small).collect()]
    assert totals == sorted(totals, reverse=True)
