"""Delivery comparisons, lost records, bills matched with payments and status periods."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmart.plans import billing, csv_loads, deliveries, status_periods
from starmart.sources.warehouse import Warehouse
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

CASES = [
    (deliveries.delivery_alerts, deliveries.DELIVERY_ALERTS_SQL),
    (deliveries.delivery_drift, deliveries.DELIVERY_DRIFT_SQL),
    (billing.monthly_delinquency_report, billing.MONTHLY_DELINQUENCY_REPORT_SQL),
    (billing.late_payment_profile, billing.LATE_PAYMENT_PROFILE_SQL),
    (status_periods.loan_status_history, status_periods.LOAN_STATUS_HISTORY_SQL),
    (status_periods.payments_by_status, status_periods.PAYMENTS_BY_STATUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, sf_dir(folder)), sf_dir(folder), sql)


def test_lost_records_match_a_plain_count(spark, small, scratch):
    warehouse = Warehouse(spark, scratch + "/wh-row-loss", "row_loss_test")
    found = {r["column_name"]: r[1:] for r in deliveries.csv_row_loss_by_column(spark, small, warehouse).collect()}
    records = [r.asDict() for r in csv_loads.typed_loan_records(spark, small, warehouse).collect()]

    def is_null(value):
        return value is None or value != value

    kept = [c for c in records[0] if 100 * sum(is_null(r[c]) for r in records) <= 30 * len(records)]
    assert list(found) == kept
    for column in kept:
        lost = [r for r in records if is_null(r[column])]
        assert found[column] == (len(lost), sum(sum(is_null(r[c]) for c in kept) == 1 for r in lost))


def test_lost_records_of_no_records(spark):
    assert [tuple(r) for r in deliveries.row_loss(spark.createDataFrame([], "a int, b double")).collect()] == [("a", 0, 0), ("b", 0, 0)]


def _events(spark, rows):
    made = [(e, loan, kind, status, amount, datetime.datetime.fromisoformat(at)) for e, loan, kind, status, amount, at in rows]
    return spark.createDataFrame(made, "event_id long, loan_id long, event_type string, loan_status string, amount double, event_time timestamp_ntz")


def test_payments_settle_bills_in_order(spark):
    day = datetime.date.fromisoformat
    bills = spark.createDataFrame(  # made up for the test
        [(1, 7, day("2016-01-10"), 50.0), (2, 7, day("2016-02-10"), 50.0), (2, 7, day("2016-02-10"), 50.0), (3, 7, day("2016-02-20"), None), (4, 8, day("2016-02-01"), 0.1)],
        "bill_id long, loan_id long, due_date date, amount_due double",
    )
    feed = _events(
        spark,
        [(1, 7, "payment", None, 60.0, "2016-01-09"), (2, 7, "payment", None, -20.0, "2016-02-11"), (3, 7, "payment", None, 60.0, "2016-03-01"), (3, 7, "payment", None, 60.0, "2016-03-01")],
    )
    found = {(str(r[0]), r[1]): (r[2], float(r[3])) for r in billing.delinquency(bills, feed).collect()}
    assert found == {
        ("2016-01-31", "Current"): (1, 0.0),
        ("2016-02-29", "Late (31-120 days)"): (1, 60.0),
        ("2016-02-29", "Late (16-30 days)"): (1, 0.1),
        ("2016-03-31", "Current"): (1, 0.0),
        ("2016-03-31", "Late (31-120 days)"): (1, 0.1),
    }
    settled = {(r["loan_id"], str(r["due_date"])): str(r["settled_on"]) for r in billing.settled_bills(bills, feed).collect()}
    assert settled == {(7, "2016-01-10"): "2016-03-01", (7, "2016-02-10"): "2016-03-01", (8, "2016-02-01"): "None"}


def test_equal_neighbours_merge_into_one_period_in_any_order(spark):
    rows = [(1, 7, "status", "Current", None, "2016-01-01"), (2, 7, "status", "Current", None, "2016-02-01"), (3, 7, "status", None, None, "2016-03-01"),
            (4, 7, "status", "Default", None, "2016-03-01"), (5, 7, "status", None, None, "2016-04-01"), (6, 8, "status", "Current", None, "2016-01-05")]
    expected = [(7, "Current", "2016-01-01", "2016-03-01", False), (7, "Default", "2016-03-01", "2016-04-01", False), (7, None, "2016-04-01", "None", True), (8, "Current", "2016-01-05", "None", True)]
    for given in (rows, rows[::-1] + rows[:3]):
        periods = status_periods.status_periods(_events(spark, given))
        assert [(r[0], r[1], str(r[2])[:10], str(r[3])[:10], r[4]) for r in periods.orderBy("loan_id", "valid_from").collect()] == expected
    then = status_periods.portfolio_on(periods, "2016-03-15")
    assert sorted(map(tuple, then.collect())) == [(7, "Default"), (8, "Current")]


def test_a_loan_with_most_events_gets_the_right_periods(spark):
    moment = F.timestamp_seconds(F.lit(1_400_000_000) + F.col("id") * 60).cast("timestamp_ntz")
    feed = spark.range(200_000).select(
        F.col("id").alias("event_id"), F.when(F.col("id") % 5 > 0, 1).otherwise(F.col("id")).alias("loan_id"), F.lit("status").alias("event_type"),
        F.floor(F.col("id") / 100).cast("string").alias("loan_status"), moment.alias("event_time"),
    )
    periods = status_periods.status_periods(feed).where("loan_id = 1")
    assert periods.count() == 2_000
    assert periods.where("is_current").select("loan_status").first()[0] == "1999"
