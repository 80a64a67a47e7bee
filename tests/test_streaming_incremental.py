"""Streaming and incremental jobs against their batch equivalents, including restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from starmart.operators.keys import first_appearance_ids
from starmart.plans import csv_loads, feed, incremental
from starmart.sources.tables import read_table
from starmart.streaming import jobs
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_stream_ingest_equals_batch_records_and_resumes(spark, medium, scratch):
    root = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    streamed = jobs.streaming_loan_ingest(spark, medium, root)
    batch = csv_loads.loan_csv_records(spark, medium)
    assert _rows(streamed) == _rows(batch)
    # A restart with the same checkpoint finds nothing new and repeats nothing.
    again = jobs.streaming_loan_ingest(spark, medium, root)
    assert again.count() == batch.count()


def test_stream_monthly_volume_equals_batch(spark, medium, scratch):
    root = tempfile.mkdtemp(prefix="volume-", dir=scratch)
    streamed = jobs.streaming_monthly_volume(spark, medium, root)
    sql = """
    WITH r AS (SELECT DISTINCT ON (source_file, line_no) * FROM loan_listings),
    m AS (SELECT make_date(CAST(substr(issue_d, 5, 4) AS INTEGER),
                 list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                               lower(substr(issue_d, 1, 3))), 1) AS issue_month, loan_amnt FROM r
          WHERE issue_d IS NOT NULL AND loan_amnt IS NOT NULL AND NOT isnan(loan_amnt))
    SELECT issue_month, count(*)::BIGINT AS record_count, sum(loan_amnt) AS total_amount FROM m GROUP BY ALL
    """
    assert_same_rows(streamed, medium, sql)


def test_stream_status_upsert_equals_batch_latest(spark, medium, scratch):
    root = tempfile.mkdtemp(prefix="upsert-", dir=scratch)
    streamed = jobs.streaming_status_upsert(spark, medium, root)
    batch = feed.latest_status_events(read_table(spark, medium, "loan_status_feed"))
    assert _rows(streamed) == _rows(batch.select("loan_id", "loan_status", "event_time", "event_id"))


def test_stream_payment_totals_equal_batch(spark, medium, scratch):
    root = tempfile.mkdtemp(prefix="payments-", dir=scratch)
    streamed = jobs.streaming_payment_totals(spark, medium, root)
    sql = """
    WITH e AS (SELECT * FROM loan_status_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
    SELECT loan_id, count(*)::BIGINT AS payment_count, sum(amount) AS total_paid, max(event_time) AS last_payment_time
    FROM e WHERE event_type = 'payment' GROUP BY loan_id
    """
    assert_same_rows(streamed, medium, sql, rel=1e-9)


def test_stream_status_monthly_within_bounds(spark, medium, scratch):
    root = tempfile.mkdtemp(prefix="monthly-", dir=scratch)
    streamed = {(r["year"], r["month"], r["event_type"]): r for r in jobs.streaming_status_monthly(spark, medium, root).collect()}
    events = read_table(spark, medium, "loan_status_feed").dropDuplicates(["event_id"])
    full = {
        (r["y"], r["m"], r["event_type"]): r
        for r in events.groupBy(F.year("event_time").alias("y"), F.month("event_time").alias("m"), "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    on_time = events.where(F.timestamp_diff("DAY", "event_time", "received_at") <= 29)
    low = {
        (r["y"], r["m"], r["event_type"]): r["n"]
        for r in on_time.groupBy(F.year("event_time").alias("y"), F.month("event_time").alias("m"), "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    for k, r in streamed.items():
        assert low.get(k, 0) <= r["event_count"] <= full[k]["n"]
    assert set(low) <= set(streamed)


ONE_SHOT_SQL = """
WITH c AS (
  SELECT *, make_date(CAST(substr(issue_d, 5, 4) AS INTEGER),
            list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                          lower(substr(issue_d, 1, 3))), 1) AS d,
         CAST(regexp_replace(trim(int_rate), '%+$', '') AS DOUBLE) / 100 AS rate,
         dense_rank() OVER (ORDER BY source_file, line_no) AS o
  FROM loan_listings
  WHERE loan_amnt IS NOT NULL AND NOT isnan(loan_amnt) AND funded_amnt IS NOT NULL AND NOT isnan(funded_amnt)
    AND term IS NOT NULL AND int_rate IS NOT NULL AND installment IS NOT NULL AND NOT isnan(installment)
    AND home_ownership IS NOT NULL AND loan_status IS NOT NULL AND issue_d IS NOT NULL AND application_type IS NOT NULL
),
o AS (SELECT home_ownership, row_number() OVER (ORDER BY min(o)) - 1 AS i FROM c GROUP BY 1),
s AS (SELECT loan_status, row_number() OVER (ORDER BY min(o)) - 1 AS i FROM c GROUP BY 1),
dd AS (SELECT d, row_number() OVER (ORDER BY min(o)) - 1 AS i FROM c GROUP BY 1)
SELECT application_type, loan_amnt, funded_amnt, term, rate AS int_rate, installment,
       o.i::BIGINT AS home_ownership_id, s.i::BIGINT AS loan_status_id, dd.i::BIGINT AS issue_d_id
FROM c JOIN o USING (home_ownership) JOIN s USING (loan_status) JOIN dd USING (d)
"""


def test_incremental_append_equals_one_shot(spark, small, scratch):
    root = tempfile.mkdtemp(prefix="incr-", dir=scratch)
    out = incremental.incremental_loan_append(spark, small, root)
    assert_same_rows(out, small, ONE_SHOT_SQL)


def test_incremental_runs_and_restarts_give_same_fact(spark, small, scratch):
    listings = read_table(spark, small, "loan_listings")
    root = tempfile.mkdtemp(prefix="incr-runs-", dir=scratch)
    star = incremental.IncrementalStar(spark, root)
    files = star.pending_files(listings)
    # First run loads three files; a second run (as after a stop) loads the rest a few at a time.
    star.load_run(listings, files[:3])
    assert sorted(r[0] for r in star.loaded().select("source_file").collect()) == files[:3]
    star.load_pending(listings, files_per_run=7)
    assert star.pending_files(listings) == []
    stepwise = star.fact().select(*[c for c in star.fact().columns if c not in ("source_file", "line_no")])
    assert_same_rows(stepwise, small, ONE_SHOT_SQL)


def test_incremental_uncommitted_batch_is_invisible(spark, small, scratch):
    listings = read_table(spark, small, "loan_listings")
    root = tempfile.mkdtemp(prefix="incr-crash-", dir=scratch)
    star = incremental.IncrementalStar(spark, root)
    files = star.pending_files(listings)
    # Simulate a run that wrote its fact part but stopped before recording the batch.
    listings.where(F.col("source_file") == files[0]).limit(3).select("source_file", "line_no").write.parquet(
        os.path.join(root, "fact", "batch=interrupted")
    )
    assert star.fact().count() == 0
    assert star.pending_files(listings) == files


def test_incremental_numbering_moves_values_not_records(spark, scratch, monkeypatch):
    rows = spark.range(3000).selectExpr(
        "concat('file', id % 3) AS source_file", "id AS line_no", "1000.0D AS loan_amnt", "900.0D AS funded_amnt", "'36 months' AS term",
        "'7.5%' AS int_rate", "30.0D AS installment", "if(id = 7, 'OWN', 'RENT') AS home_ownership", "'Current' AS loan_status",
        "'Mar-2012' AS issue_d", "'Individual' AS application_type",
    )
    numbered = []

    def counting(df, *args):
        numbered.append(df.count())
        return first_appearance_ids(df, *args)

    monkeypatch.setattr(incremental, "first_appearance_ids", counting)
    star = incremental.IncrementalStar(spark, tempfile.mkdtemp(prefix="incr-values-", dir=scratch))
    star.load_pending(rows)
    assert numbered == [4, 3, 3]
    counts = star.fact().groupBy("home_ownership_id").count().collect()
    assert {r[0]: r[1] for r in counts} == {0: 2999, 1: 1}
    assert {r[0]: r[1] for r in star.dimension("home_ownership", "home_ownership_id").collect()} == {"RENT": 0, "OWN": 1}


def _deliver(df, path):
    """Write ``df`` as one parquet file, as a delivery lands in the stream's folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)


def _split_table(spark, source, table, folder, column):
    """Deliver the first half of ``table`` (by ``column``) now; return the rest and its file name."""
    df = read_table(spark, source, table)
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    cut = values[len(values) // 2]
    _deliver(df.where(F.col(column) < cut), os.path.join(folder, f"{table}.parquet"))
    return df.where(F.col(column) >= cut), os.path.join(folder, f"{table}_late.parquet")


def test_streams_resume_after_a_stop(spark, small, scratch):
    feed_dir = tempfile.mkdtemp(prefix="feed-in-", dir=scratch)
    rest, second = _split_table(spark, small, "loan_status_feed", feed_dir, "received_at")
    root_up = tempfile.mkdtemp(prefix="upsert-resume-", dir=scratch)
    root_pay = tempfile.mkdtemp(prefix="pay-resume-", dir=scratch)
    jobs.streaming_status_upsert(spark, feed_dir, root_up)
    jobs.streaming_payment_totals(spark, feed_dir, root_pay)
    # The rest of the feed arrives after the stop; the same checkpoints resume.
    _deliver(rest, second)
    upsert = jobs.streaming_status_upsert(spark, feed_dir, root_up)
    payments = jobs.streaming_payment_totals(spark, feed_dir, root_pay)
    events = read_table(spark, small, "loan_status_feed")
    want_up = feed.latest_status_events(events).select("loan_id", "loan_status", "event_time", "event_id")
    assert _rows(upsert) == _rows(want_up)
    distinct = events.where("event_type = 'payment'").distinct()
    want_pay = distinct.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("total_paid"), F.max("event_time").alias("last_payment_time")
    )
    got = {r["loan_id"]: r for r in payments.collect()}
    for r in want_pay.collect():
        g = got[r["loan_id"]]
        assert g["payment_count"] == r["payment_count"] and g["last_payment_time"] == r["last_payment_time"]
        assert abs(g["total_paid"] - r["total_paid"]) < 1e-6
    assert len(got) == want_pay.count()


def test_monthly_volume_resumes_and_late_files_update_months(spark, small, scratch):
    folder = tempfile.mkdtemp(prefix="listings-in-", dir=scratch)
    rest, second = _split_table(spark, small, "loan_listings", folder, "source_file")
    root = tempfile.mkdtemp(prefix="volume-resume-", dir=scratch)
    first = jobs.streaming_monthly_volume(spark, folder, root).agg(F.sum("record_count")).first()[0]
    _deliver(rest, second)
    final = jobs.streaming_monthly_volume(spark, folder, root)
    batch = jobs.streaming_monthly_volume(spark, small, tempfile.mkdtemp(prefix="volume-batch-", dir=scratch))
    assert _rows(final) == _rows(batch)
    assert first < final.agg(F.sum("record_count")).first()[0]
