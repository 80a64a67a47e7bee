"""Reports that join the servicing feed with what it settles: vintages and reversed payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import month_year_date, strip_spaces
from starmart.plans.listings import latest_versions
from starmart.sources.tables import read_table


def _month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def vintage_performance(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Charged-off share of the loans of each issue month, by months on book.

    A loan counts from its first charge-off in or after its issue month. Charge-offs are
    reduced to one a loan and month before the join, so a loan with very many events is no burden.
    """
    latest = latest_versions(listings.select("id", *loans.FILE_ORDER, "issue_d"))
    issued = latest.select("id", month_year_date("issue_d").alias("issue_month")).where("issue_month is not null")
    status = F.lower(F.upper(strip_spaces("loan_status")))
    events = feed.where((F.col("event_type") == "status") & status.endswith("charged off"))
    events = events.select(F.col("loan_id").alias("id"), _month_number("event_time").alias("month")).distinct()
    on_book = F.col("month") - _month_number("issue_month")
    first = issued.join(events, "id").where(on_book >= 0).groupBy("id", "issue_month").agg(F.min(on_book).cast("int").alias("months_on_book"))
    charged = first.groupBy("issue_month", "months_on_book").agg(F.count("*").alias("charged"))

    last = feed.agg(F.max("event_time").alias("last")).select(_month_number("last")).first()[0]
    ages = F.sequence(F.lit(0), F.lit(last).cast("int") - _month_number("issue_month"))
    months = issued.groupBy("issue_month").agg(F.count("*").alias("loan_count")).where(_month_number("issue_month") <= F.lit(last))
    grid = months.select("*", F.explode(ages).alias("months_on_book")).join(charged, ["issue_month", "months_on_book"], "left")
    so_far = F.sum(F.coalesce("charged", F.lit(0))).over(Window.partitionBy("issue_month").orderBy("months_on_book"))
    return grid.select("issue_month", "months_on_book", "loan_count", so_far.alias("charged_off_count")).withColumn(
        "charged_off_share", F.col("charged_off_count") / F.col("loan_count")
    )


def monthly_vintage_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return vintage_performance(read_table(spark, source_dir, loans.LISTINGS), read_table(spark, source_dir, loans.STATUS_FEED))


def reversal_audit(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Reversed payments per loan and channel, with the original payments that notices name for them."""
    payments = feed.where("event_type = 'payment' and amount is not null and not isnan(amount)").select("event_id", "loan_id", "channel", "amount").distinct()
    reversals = payments.where("amount < 0").withColumnRenamed("event_id", "reversal_event_id")
    originals = payments.where("amount > 0").select(F.col("event_id").alias("original_event_id"), "loan_id", F.col("amount").alias("original"))
    named = notices.select("reversal_event_id", "original_event_id").distinct()
    found = reversals.drop("amount").join(named, "reversal_event_id").join(originals, ["original_event_id", "loan_id"])

    explained = found.select("reversal_event_id", F.lit(True).alias("explained")).distinct()
    taken = reversals.join(explained, "reversal_event_id", "left").drop("reversal_event_id")
    given = found.select("loan_id", "channel", "original_event_id", "original").distinct()
    both = taken.unionByName(given, allowMissingColumns=True)
    return both.groupBy("loan_id", "channel").agg(
        F.count("amount").alias("reversal_count"),
        F.sum("amount").alias("reversed_total"),
        F.sort_array(F.collect_list("original_event_id")).alias("original_event_ids"),
        F.coalesce(F.sum("original"), F.lit(0.0)).alias("original_total"),
        F.count_if(F.col("amount").isNotNull() & F.col("explained").isNull()).alias("unexplained_count"),
    )


def payment_reversal_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reversal_audit(read_table(spark, source_dir, loans.STATUS_FEED), read_table(spark, source_dir, "payment_reversals"))


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the reports return, for tests.

MONTHLY_VINTAGE_PERFORMANCE_SQL = """
WITH l AS (
  SELECT id, make_date(CAST(substr(issue_d, 5, 4) AS INTEGER), list_position(
           ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(issue_d, 1, 3))), 1) AS m
  FROM (SELECT * FROM loan_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) = 1)
  WHERE issue_d IS NOT NULL
),
c AS (
  SELECT l.id, l.m, min(datediff('month', l.m, CAST(event_time AS DATE))) AS age FROM l JOIN loan_status_feed f ON f.loan_id = l.id
  WHERE event_type = 'status' AND lower(trim(f.loan_status)) LIKE '%charged off' AND datediff('month', l.m, CAST(event_time AS DATE)) >= 0
  GROUP BY ALL
),
g AS (
  SELECT m, n, unnest(range(0, datediff('month', m, (SELECT CAST(max(event_time) AS DATE) FROM loan_status_feed)) + 1)) AS age
  FROM (SELECT m, count(*) AS n FROM l GROUP BY m)
)
SELECT g.m AS issue_month, g.age::INTEGER AS months_on_book, g.n::BIGINT AS loan_count, count(c.id)::BIGINT AS charged_off_count,
       count(c.id) / g.n AS charged_off_share
FROM g LEFT JOIN c ON c.m = g.m AND c.age <= g.age GROUP BY g.m, g.age, g.n
"""

PAYMENT_REVERSAL_AUDIT_SQL = """
WITH p AS (
  SELECT event_id, loan_id, channel, amount FROM loan_status_feed WHERE event_type = 'payment' AND amount IS NOT NULL AND NOT isnan(amount)
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
pairs AS (
  SELECT DISTINCT r.loan_id, r.channel, r.event_id AS reversal, o.event_id AS original, o.amount
  FROM payment_reversals n JOIN p r ON r.event_id = n.reversal_event_id AND r.amount < 0
  JOIN p o ON o.event_id = n.original_event_id AND o.amount > 0 AND o.loan_id = r.loan_id
),
o AS (
  SELECT loan_id, channel, list(original ORDER BY original) AS ids, sum(amount) AS total
  FROM (SELECT DISTINCT loan_id, channel, original, amount FROM pairs) GROUP BY ALL
),
r AS (
  SELECT loan_id, channel, count(*) AS n, sum(amount) AS total, count(*) FILTER (WHERE event_id NOT IN (SELECT reversal FROM pairs)) AS open
  FROM p WHERE amount < 0 GROUP BY ALL
)
SELECT r.loan_id, r.channel, r.n::BIGINT AS reversal_count, r.total AS reversed_total, coalesce(o.ids, []) AS original_event_ids,
       coalesce(o.total, 0) AS original_total, r.open::BIGINT AS unexplained_count
FROM r LEFT JOIN o ON o.loan_id = r.loan_id AND o.channel IS NOT DISTINCT FROM r.channel
"""
