"""Results don't depend on file layout, table size, session zone or interrupted runs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import month_year_date, percent_fraction
from starmart.operators import profile, quality
from starmart.plans import csv_loads, refresh, reports, servicing
from starmart.sources.tables import read_table
from starmart.streaming import jobs
from starmart.streaming.ledger import BatchLedger
from tests.oracle import assert_same_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def parts_dir(spark, small, scratch):
    """The input tables as folders of shuffled part files."""
    folder = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    for table in (loans.LISTINGS, loans.CSV_LINES, loans.STATUS_FEED):
        read_table(spark, small, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.streaming_loan_ingest, jobs.streaming_monthly_volume, jobs.streaming_status_upsert, jobs.streaming_payment_totals, jobs.streaming_status_monthly])
def test_streams_read_folders_of_parts(spark, small, parts_dir, job):
    def rounded(df):
        return rows(df.select(*[F.round(c, 4).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]))

    whole = rounded(job(spark, small))
    assert whole and rounded(job(spark, parts_dir)) == whole


def test_months_of_a_stream_ignore_the_session_zone(spark, small):
    def counts():
        return rows(jobs.streaming_status_monthly(spark, small).select("year", "month", "event_type", "event_count"))

    expected = counts()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert counts() == expected
        text = spark.createDataFrame([("2016-03-13 02:30:00",), ("2016-03-13 02:30:00\n",)], "created_at string")
        typed = text.select(csv_loads.typed_value("created_at", "timestamp_ntz").cast("string")).collect()
        assert [r[0] for r in typed] == ["2016-03-13 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unfinished_attempts_are_not_read(spark, scratch):
    root = tempfile.mkdtemp(prefix="ledger-", dir=scratch)
    ledger = BatchLedger(spark, root, "n bigint")
    assert ledger.read().count() == 0
    spark.range(1).toDF("n").write.parquet(f"{root}/rows/batch_id=0/attempt=0")
    ledger.write(0, spark.range(10).toDF("n"))
    ledger.write(0, spark.range(10).toDF("n"))
    assert ledger.read().count() == 10


def test_csv_refresh_loads_a_large_delivery(spark):
    fact = refresh.csv_star_refresh(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert fact.count() > 10_000
    assert dict(fact.dtypes)["application_type"] == "string"


def test_reports_do_not_sort_the_fact(spark, small):
    plan = reports.rate_metrics_by_term(spark, small)._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan


def test_single_values(spark):
    texts = spark.createDataFrame([("Dec-2015\n", "12%"), ("Dec-2015", "12\n3")], "d string, p string")
    assert [r[0] is None for r in texts.select(month_year_date("d")).collect()] == [True, False]
    assert [r[0] for r in texts.select(percent_fraction("p")).collect()] == [0.12, None]
    counts = spark.createDataFrame([(50049999999, 1000000000000), (1, 8), (0, 0)], "part long, whole long")
    assert [str(r[0]) for r in counts.select(quality.rounded_percent("part", "whole")).collect()] == ["5.00", "12.50", "None"]
    blank = spark.createDataFrame([("",), ("a",)], "t string")
    assert round(blank.select(profile.approx_distinct(blank, "t")).first()[0]) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_servicing_reports(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(servicing.monthly_vintage_performance(spark, source), source, servicing.MONTHLY_VINTAGE_PERFORMANCE_SQL)
    assert_same_rows(servicing.payment_reversal_audit(spark, source), source, servicing.PAYMENT_REVERSAL_AUDIT_SQL, rel=1e-9)
