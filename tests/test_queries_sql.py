"""Profiles, checks, dimensions, listing analytics and feed jobs against expected-result SQL run by DuckDB."""

import pytest

from starmart.plans import checks, feed, listings, refresh
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    ("null_profile", checks.null_profile, checks.NULL_PROFILE_SQL),
    ("column_pruning_plan", checks.column_pruning_plan, checks.COLUMN_PRUNING_PLAN_SQL),
    ("critical_missing", checks.critical_missing, checks.CRITICAL_MISSING_SQL),
    ("usable_columns", checks.usable_columns, checks.USABLE_COLUMNS_SQL),
    ("distinct_value_counts", checks.distinct_value_counts, checks.DISTINCT_VALUE_COUNTS_SQL),
    ("size_profile", checks.size_profile, checks.SIZE_PROFILE_SQL),
    ("loan_amount_summary", checks.loan_amount_summary, checks.LOAN_AMOUNT_SUMMARY_SQL),
    ("input_contract", checks.input_contract, checks.INPUT_CONTRACT_SQL),
    ("loan_dry_run", checks.loan_dry_run, checks.LOAN_DRY_RUN_SQL),
    ("range_coverage", checks.range_coverage, checks.RANGE_COVERAGE_SQL),
    ("retention_rate", checks.retention_rate, checks.RETENTION_RATE_SQL),
    ("dimension_cardinality", checks.dimension_cardinality, checks.DIMENSION_CARDINALITY_SQL),
    ("fact_integrity", checks.fact_integrity, checks.FACT_INTEGRITY_SQL),
    ("business_rule_violations", checks.business_rule_violations, checks.BUSINESS_RULE_VIOLATIONS_SQL),
    ("range_rule_warnings", checks.range_rule_warnings, checks.RANGE_RULE_WARNINGS_SQL),
    ("issue_rate_report", checks.issue_rate_report, checks.ISSUE_RATE_REPORT_SQL),
    ("schema_conformance_errors", checks.schema_conformance_errors, checks.SCHEMA_CONFORMANCE_ERRORS_SQL),
    ("category_dimensions", refresh.category_dimensions, refresh.CATEGORY_DIMENSIONS_SQL),
    ("issue_date_dimension", refresh.issue_date_dimension, refresh.ISSUE_DATE_DIMENSION_SQL),
    ("status_dimension_enriched", refresh.status_dimension_enriched, refresh.STATUS_DIMENSION_ENRICHED_SQL),
    ("ownership_dimension_enriched", refresh.ownership_dimension_enriched, refresh.OWNERSHIP_DIMENSION_ENRICHED_SQL),
    ("fact_identity_keys", refresh.fact_identity_keys, refresh.FACT_IDENTITY_KEYS_SQL),
    ("parse_text_fields", refresh.parse_text_fields, refresh.PARSE_TEXT_FIELDS_SQL),
    ("latest_loan_version", listings.latest_loan_version, listings.LATEST_LOAN_VERSION_SQL),
    ("duplicate_loan_records", listings.duplicate_loan_records, listings.DUPLICATE_LOAN_RECORDS_SQL),
    ("grade_state_portfolio", listings.grade_state_portfolio, listings.GRADE_STATE_PORTFOLIO_SQL),
    ("delivery_lag_profile", listings.delivery_lag_profile, listings.DELIVERY_LAG_PROFILE_SQL),
    ("feed_status_reconciliation", listings.feed_status_reconciliation, listings.FEED_STATUS_RECONCILIATION_SQL),
    ("status_transition_counts", feed.status_transition_counts, feed.STATUS_TRANSITION_COUNTS_SQL),
    ("feed_late_arrivals", feed.feed_late_arrivals, feed.FEED_LATE_ARRIVALS_SQL),
    ("orphan_feed_events", feed.orphan_feed_events, feed.ORPHAN_FEED_EVENTS_SQL),
    ("calendar_attributes", feed.calendar_attributes, feed.CALENDAR_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, medium, name, query, sql):
    assert_same_rows(query(spark, medium), medium, sql)


@pytest.mark.parametrize(
    "name,query,sql",
    [c for c in CASES if c[0] in {"null_profile", "distinct_value_counts", "size_profile", "latest_loan_version",
                                   "duplicate_loan_records", "status_transition_counts", "orphan_feed_events",
                                   "parse_text_fields", "feed_late_arrivals", "delivery_lag_profile",
                                   "feed_status_reconciliation", "loan_dry_run"}],
)
def test_query_matches_sql_on_odd_rows(spark, name, query, sql):
    odd = sf_dir("odd")
    assert_same_rows(query(spark, odd), odd, sql)


def test_run_summary_matches_sql(spark, medium, scratch):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh-summary", "summary_test")
    assert_same_rows(refresh.run_summary(spark, medium, wh), medium, refresh.RUN_SUMMARY_SQL)


def test_row_quality_flags_matches_sql(spark, medium, scratch):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh-flags", "flags_test")
    assert_same_rows(refresh.row_quality_flags(spark, medium, wh), medium, refresh.ROW_QUALITY_FLAGS_SQL)


def test_loan_status_upsert_matches_sql(spark, medium, scratch):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh-upsert", "upsert_test")
    assert_same_rows(feed.loan_status_upsert(spark, medium, wh), medium, feed.LOAN_STATUS_UPSERT_SQL)


def test_status_upsert_keeps_what_earlier_runs_stored(spark, small, scratch):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh-upsert-twice", "upsert_twice_test")
    listings, events = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("loan_listings", "loan_status_feed"))
    early = "loan_id % 2 = 0 and event_id % 2 = 0"
    deliveries = {
        "half": (listings.where("id % 2 = 0"), events.where(early)),
        "rest": (listings.where("id % 2 = 1"), events.where(f"not ({early})")),  # also events of loans listed before
        "nothing": (listings.limit(0), events.limit(0)),
    }
    for name, (listed, happened) in deliveries.items():
        listed.write.parquet(f"{scratch}/upsert-{name}/loan_listings.parquet")
        happened.write.parquet(f"{scratch}/upsert-{name}/loan_status_feed.parquet")
        merged = feed.loan_status_upsert(spark, f"{scratch}/upsert-{name}", wh)
    assert_same_rows(merged, small, feed.LOAN_STATUS_UPSERT_SQL)


def test_key_constraint_violations_match_sql(spark, medium, scratch):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh-keys", "keys_test")
    assert_same_rows(checks.key_constraint_violations(spark, medium, wh), medium, checks.KEY_CONSTRAINT_VIOLATIONS_SQL)


def test_orphan_fact_keys_empty_on_consistent_build(spark, small, scratch):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh-orphans", "orphans_test")
    assert checks.orphan_fact_keys(spark, small, wh).count() == 0
