"""Structured Streaming jobs over the delivered files and the servicing feed.

Each job reads its input as a file stream, processes micro-batches with the
same operators as the batch jobs, and writes through ``foreachBatch`` into a
:class:`~starmart.streaming.ledger.BatchLedger`. Progress lives in the query's
checkpoint folder, so stopping and restarting with the same ``root`` resumes
where the last committed batch ended. ``trigger(availableNow=True)`` processes
everything available and stops, which suits scheduled runs and tests; a
long-running deployment uses a processing-time trigger instead.

All files that are there when a run starts form one micro-batch. The lines of a delivery
may be spread over several of them, but must all be there by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import month_year_date
from starmart.session import run_id, shared_dir
from starmart.sources.csv_text import malformed_records, parse_lines, records_by_name
from starmart.sources.tables import table_path
from starmart.streaming.ledger import BatchLedger


def default_stream_root(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/starmart_streams/{job}/{run_id()}"


def table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A file stream over one input table: a file, or a folder of part files, whose name starts with the table's."""
    schema = spark.read.parquet(table_path(source_dir, table)).schema
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def _run(stream: DataFrame, root: str, handler, mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


_RECORD_SCHEMA = "source_file string, line_no bigint, " + ", ".join(f"`{c}` string" for c in loans.CSV_RECORD_COLUMNS)


def ingest_csv_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parse arriving delivery files into records, exactly once; quarantine over-long records."""
    records = BatchLedger(spark, f"{root}/records", _RECORD_SCHEMA)
    quarantine = BatchLedger(
        spark, f"{root}/quarantine", "source_file string, line_no bigint, field_count int, expected_count int"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        records.write(batch_id, records_by_name(parsed, loans.CSV_RECORD_COLUMNS))
        quarantine.write(batch_id, malformed_records(parsed))

    _run(lines, root, handle)
    return records.read().drop("batch_id", "attempt")


def streaming_loan_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_stream_root(spark, "loan_ingest")
    return ingest_csv_stream(spark, table_stream(spark, source_dir, loans.CSV_LINES), root)


def monthly_volume_stream(spark: SparkSession, listings: DataFrame, root: str) -> DataFrame:
    """Running monthly record count and volume.

    A record may arrive again in a later batch, so records are kept by file and line, and counted once on read.
    """
    records = BatchLedger(spark, f"{root}/records", "source_file string, line_no bigint, issue_month date, loan_amnt double")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select("source_file", "line_no", month_year_date("issue_d").alias("issue_month"), "loan_amnt")
        records.write(batch_id, dated.where("issue_month is not null and loan_amnt is not null and not isnan(loan_amnt)"))

    _run(listings, root, handle)
    return (
        records.read()
        .dropDuplicates(["source_file", "line_no"])
        .groupBy("issue_month")
        .agg(F.count("*").alias("record_count"), F.sum("loan_amnt").alias("total_amount"))
    )


def streaming_monthly_volume(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_stream_root(spark, "monthly_volume")
    return monthly_volume_stream(spark, table_stream(spark, source_dir, loans.LISTINGS), root)


def status_monthly_stream(spark: SparkSession, feed: DataFrame, root: str, max_delay: str = "29 days") -> DataFrame:
    """Events and payment totals per event day and type, with watermark-bounded state.

    A repeated event is dropped by a de-duplication keyed on (event_id, event_time),
    whose state expires with the watermark; events arriving later than
    ``max_delay`` behind the newest event time may be left out. Daily windows let
    the state of closed days be discarded; the monthly roll-up happens on read.
    """
    daily = BatchLedger(
        spark, f"{root}/daily", "day timestamp_ntz, event_type string, event_count bigint, total_amount double"
    )
    # Watermarks need a zoned timestamp: the wall clock is read as UTC, whatever the session's zone.
    counted = (
        feed.withColumn("_ts", F.concat(F.col("event_time").cast("string"), F.lit("Z")).cast("timestamp"))
        .withWatermark("_ts", max_delay)
        .dropDuplicates(["event_id", "_ts"])
        .groupBy(F.window("_ts", "1 day").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.sum("amount").alias("total_amount"))
        .select(F.expr("date_from_unix_date(cast(unix_seconds(w.start) div 86400 as int))").cast("timestamp_ntz").alias("day"), "event_type", "event_count", "total_amount")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily.write(batch_id, batch)

    _run(counted, root, handle, mode="update")
    latest = daily.latest_per_key(["day", "event_type"])
    return latest.groupBy(
        F.year("day").alias("year"), F.month("day").alias("month"), "event_type"
    ).agg(F.sum("event_count").cast("bigint").alias("event_count"), F.sum("total_amount").alias("total_amount"))


def streaming_status_monthly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_stream_root(spark, "status_monthly")
    return status_monthly_stream(spark, table_stream(spark, source_dir, loans.STATUS_FEED), root)


def status_upsert_stream(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Live current status per loan: each batch's newest event per loan, merged by max on read.

    The newest-wins rule (event_time, then event_id) is a max, so merging is
    idempotent and independent of batch boundaries, repeats and arrival order.
    """
    partial = BatchLedger(spark, f"{root}/status", "loan_id bigint, event_time timestamp_ntz, event_id bigint, loan_status string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = (
            batch.where(F.col("event_type") == "status")
            .groupBy("loan_id")
            .agg(F.max(F.struct("event_time", "event_id", "loan_status")).alias("_e"))
            .select("loan_id", "_e.event_time", "_e.event_id", "_e.loan_status")
        )
        partial.write(batch_id, best)

    _run(feed, root, handle)
    merged = partial.read().groupBy("loan_id").agg(F.max(F.struct("event_time", "event_id", "loan_status")).alias("_e"))
    return merged.select("loan_id", F.col("_e.loan_status").alias("loan_status"), F.col("_e.event_time").alias("event_time"), F.col("_e.event_id").alias("event_id"))


def streaming_status_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_stream_root(spark, "status_upsert")
    return status_upsert_stream(spark, table_stream(spark, source_dir, loans.STATUS_FEED), root)


def payment_totals_stream(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Running payment count, total and last time per loan; each event_id counted once.

    De-duplication by event_id keeps streaming state per event id (use the
    RocksDB state store for large feeds); the per-loan totals are an update-mode
    aggregation whose latest row per loan is the current value.
    """
    totals = BatchLedger(
        spark, f"{root}/totals", "loan_id bigint, payment_count bigint, total_paid double, last_payment_time timestamp_ntz"
    )
    running = (
        feed.where(F.col("event_type") == "payment")
        .dropDuplicates(["event_id"])
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("amount").alias("total_paid"),
            F.max("event_time").alias("last_payment_time"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.write(batch_id, batch)

    _run(running, root, handle, mode="update")
    return totals.latest_per_key(["loan_id"]).select("loan_id", "payment_count", "total_paid", "last_payment_time")


def streaming_payment_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or default_stream_root(spark, "payment_totals")
    return payment_totals_stream(spark, table_stream(spark, source_dir, loans.STATUS_FEED), root)


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect): each stream's final result over the whole input.

STREAMING_MONTHLY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT ON (source_file, line_no) * FROM loan_listings),
m AS (SELECT make_date(CAST(substr(issue_d, 5, 4) AS INTEGER),
             list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                           lower(substr(issue_d, 1, 3))), 1) AS issue_month, loan_amnt FROM r
      WHERE issue_d IS NOT NULL AND loan_amnt IS NOT NULL AND NOT isnan(loan_amnt))
SELECT issue_month, count(*)::BIGINT AS record_count, sum(loan_amnt) AS total_amount FROM m
WHERE issue_month IS NOT NULL GROUP BY ALL
"""

STREAMING_STATUS_UPSERT_SQL = """
SELECT loan_id, loan_status, event_time, event_id FROM loan_status_feed WHERE event_type = 'status'
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) = 1
"""

STREAMING_PAYMENT_TOTALS_SQL = """
WITH e AS (SELECT * FROM loan_status_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT loan_id, count(*)::BIGINT AS payment_count, sum(amount) AS total_paid, max(event_time) AS last_payment_time
FROM e WHERE event_type = 'payment' GROUP BY loan_id
"""
