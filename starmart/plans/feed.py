"""Servicing-feed jobs: transitions, lateness, orphans, calendar days and the status upsert.

The feed repeats whole events; every job first keeps each event_id once. Events
are heavily skewed towards a few loans, so nothing here partitions by loan for a
window: latest-per-loan is a partially aggregated ``max`` over a struct, and
previous-event logic uses the range-numbered self-join of ``operators.keys``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.calendar import calendar_columns
from starmart.operators.keys import with_previous
from starmart.plans.listings import latest_versions
from starmart.plans.refresh import calendar_sql
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse


def distinct_events(feed: DataFrame) -> DataFrame:
    """Each event_id once.

    The feed promises that rows sharing an event_id are whole-row copies, so a
    row-level ``distinct`` is exact here; it groups on the row itself with no
    aggregation buffer, which Spark runs as a hash aggregate with map-side
    de-duplication (a keyed ``dropDuplicates`` keeps ``first()`` buffers of text
    columns and falls back to a sort-based aggregate).
    """
    return feed.distinct()


def _feed(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct events, projected first: event_id determines the row, so the result is the same
    and the de-duplication shuffle carries only the needed columns."""
    feed = read_table(spark, source_dir, loans.STATUS_FEED)
    if columns:
        feed = feed.select("event_id", *[c for c in columns if c != "event_id"])
    return distinct_events(feed)


def status_transitions(events: DataFrame) -> DataFrame:
    """(from_status, to_status, transitions) over consecutive status events of each loan."""
    status = events.where(F.col("event_type") == "status").select("loan_id", "event_time", "event_id", "loan_status")
    paired = with_previous(status, ["loan_id"], ["event_time", "event_id"], ["loan_status", "event_id"])
    moved = paired.where(F.col("prev_event_id").isNotNull() & ~F.col("prev_loan_status").eqNullSafe(F.col("loan_status")))
    return moved.groupBy(F.col("prev_loan_status").alias("from_status"), F.col("loan_status").alias("to_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions")
    )


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_transitions(_feed(spark, source_dir, ["loan_id", "event_type", "event_time", "loan_status"]))


def lateness_hours() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) / F.lit(3.6e9)


def feed_late_arrivals(spark: SparkSession, source_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per event month: events, events arriving more than ``late_hours`` late, worst lateness."""
    events = _feed(spark, source_dir, ["event_time", "received_at"]).withColumn("_late", lateness_hours())
    return (
        events.groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_if(F.col("_late") > late_hours).cast("bigint").alias("late_events"),
            F.max("_late").cast("double").alias("max_lateness_hours"),
        )
    )


def orphan_feed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events naming a loan id that no delivery lists (anti-join; skewed ids are split by AQE)."""
    ids = read_table(spark, source_dir, loans.LISTINGS).select(F.col("id").alias("loan_id")).distinct()
    events = _feed(spark, source_dir, ["loan_id", "event_type", "event_time"])
    return events.join(ids, "loan_id", "left_anti").select("event_id", "loan_id", "event_type", "event_time")


def calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar and fiscal attributes of every day with a servicing event."""
    days = read_table(spark, source_dir, loans.STATUS_FEED).select(F.to_date("event_time").alias("calendar_date")).distinct()
    return days.select("calendar_date", *[c.alias(n) for n, c in calendar_columns("calendar_date").items()])


# ------------------------------------------------------------------ status upsert


def latest_status_events(events: DataFrame) -> DataFrame:
    """Per loan, the status event with the latest (event_time, event_id)."""
    status = events.where(F.col("event_type") == "status")
    best = status.groupBy("loan_id").agg(F.max(F.struct("event_time", "event_id", "loan_status")).alias("_e"))
    return best.select("loan_id", F.col("_e.loan_status").alias("loan_status"), F.col("_e.event_time").alias("event_time"), F.col("_e.event_id").alias("event_id"))


def merge_newest(current: DataFrame, updates: DataFrame, key: str, rank_cols: list[str]) -> DataFrame:
    """Upsert: for each key keep the row with the greatest ``rank_cols`` from either side.

    Idempotent and order-independent -- re-applying or reordering updates gives the
    same table -- and an older update never replaces a newer row. One partially
    aggregated ``max`` instead of a join.
    """
    cols = [c for c in current.columns if c != key]
    both = current.select(key, *cols).unionByName(updates.select(key, *cols))
    best = both.groupBy(key).agg(F.max(F.struct(*rank_cols, *[c for c in cols if c not in rank_cols])).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def listed_status(listings: DataFrame) -> DataFrame:
    """Current-status rows taken from each loan's latest listing."""
    latest = latest_versions(listings.select("id", *loans.FILE_ORDER, "loan_status"))
    return latest.select(
        F.col("id").alias("loan_id"),
        F.lit(0).alias("_precedence"),
        F.lit(None).cast("timestamp_ntz").alias("status_time"),
        F.lit(None).cast("bigint").alias("_event_id"),
        *loans.FILE_ORDER,
        "loan_status",
        F.lit("listing").alias("status_source"),
    )


def feed_status(events: DataFrame, known: DataFrame) -> DataFrame:
    """Status events of known loans as upsert rows; feed rows outrank listing rows."""
    status = events.where(F.col("event_type") == "status").join(known, "loan_id", "left_semi")
    return status.select(
        "loan_id",
        F.lit(1).alias("_precedence"),
        F.col("event_time").alias("status_time"),
        F.col("event_id").alias("_event_id"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        "loan_status",
        F.lit("feed").alias("status_source"),
    )


STATUS_TABLE = "loan_current_status"
STATUS_RANK = ["_precedence", "status_time", "_event_id", *loans.FILE_ORDER]


def loan_status_upsert(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge listings and feed status events into the keyed current-status table; returns the table.

    With a ``warehouse``, loans and statuses stored there by earlier runs take part, so a run needs
    only what is new: later listings, and events of loans listed now or before. Without one, the
    table is built from this input alone.
    """
    current = listed_status(read_table(spark, source_dir, loans.LISTINGS))
    if warehouse and warehouse.exists(STATUS_TABLE):
        current = current.unionByName(warehouse.read(STATUS_TABLE))
    events = _feed(spark, source_dir, ["loan_id", "event_type", "event_time", "loan_status"])
    merged = merge_newest(current, feed_status(events, current.select("loan_id")), "loan_id", STATUS_RANK)
    stored = (warehouse or Warehouse(spark)).replace(STATUS_TABLE, merged)
    return stored.select("loan_id", "loan_status", "status_source", "status_time")


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the feed jobs return, for tests.

_DISTINCT_EVENTS = "SELECT * FROM loan_status_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1"

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH e AS ({_DISTINCT_EVENTS}),
s AS (
  SELECT loan_status, lag(loan_status) OVER w AS prev_status, lag(event_id) OVER w AS prev_id
  FROM e WHERE event_type = 'status'
  WINDOW w AS (PARTITION BY loan_id ORDER BY event_time, event_id)
)
SELECT prev_status AS from_status, loan_status AS to_status, count(*)::BIGINT AS transitions
FROM s WHERE prev_id IS NOT NULL AND prev_status IS DISTINCT FROM loan_status
GROUP BY ALL
"""

FEED_LATE_ARRIVALS_SQL = f"""
WITH e AS ({_DISTINCT_EVENTS}),
l AS (SELECT event_time, epoch_us(received_at) - epoch_us(event_time) AS late_us FROM e)
SELECT year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE late_us / 3.6e9 > 24))::BIGINT AS late_events,
       max(late_us / 3.6e9)::DOUBLE AS max_lateness_hours
FROM l GROUP BY ALL
"""

ORPHAN_FEED_EVENTS_SQL = f"""
WITH e AS ({_DISTINCT_EVENTS})
SELECT event_id, loan_id, event_type, event_time FROM e
WHERE loan_id NOT IN (SELECT id FROM loan_listings)
"""

CALENDAR_ATTRIBUTES_SQL = """
WITH days AS (SELECT DISTINCT CAST(event_time AS DATE) AS calendar_date FROM loan_status_feed)
SELECT calendar_date, """ + calendar_sql("calendar_date") + """
FROM days
"""

LOAN_STATUS_UPSERT_SQL = f"""
WITH listed AS (
  SELECT id AS loan_id, loan_status FROM loan_listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) = 1
),
e AS ({_DISTINCT_EVENTS}),
latest_event AS (
  SELECT loan_id, loan_status, event_time FROM e WHERE event_type = 'status'
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT l.loan_id, coalesce(CASE WHEN f.loan_id IS NOT NULL THEN f.loan_status END, l.loan_status) AS loan_status,
       CASE WHEN f.loan_id IS NOT NULL THEN 'feed' ELSE 'listing' END AS status_source,
       f.event_time AS status_time
FROM listed l LEFT JOIN latest_event f USING (loan_id)
"""
