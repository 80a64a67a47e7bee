"""What borrowers owe: payments matched with bills, overdue classes at month end, days to settle.

No record says which payment settles which bill. Payments settle a loan's bills in order, so both
sides become running sums: a bill is settled once the sum paid reaches the sum billed up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import month_year_date
from starmart.operators.keys import with_latest
from starmart.plans.listings import latest_versions
from starmart.sources.tables import read_table

#: Overdue classes: the most days that each covers, and its name. More days are a default.
OVERDUE_CLASSES = [(0, "Current"), (15, "In Grace Period"), (30, "Late (16-30 days)"), (120, "Late (31-120 days)")]
DEFAULTED = "Default"


def _cents(amount: str) -> Column:
    return F.round(F.col(amount) * 100).cast("bigint")


def billed_amounts(bills: DataFrame) -> DataFrame:
    """bill_id, loan_id, due_date and ``cents`` of every bill that asks for money, each bill once."""
    known = bills.where("amount_due is not null and not isnan(amount_due)")
    return known.select("bill_id", "loan_id", "due_date", _cents("amount_due").alias("cents")).where("cents > 0").distinct()


def paid_by_day(feed: DataFrame) -> DataFrame:
    """loan_id, ``day`` and ``cents``, payments less reversals; each event counts once."""
    known = feed.where("event_type = 'payment' and amount is not null and not isnan(amount)")
    events = known.select("event_id", "loan_id", F.to_date("event_time").alias("day"), _cents("amount").alias("cents")).distinct()
    return events.groupBy("loan_id", "day").agg(F.sum("cents").alias("cents"))


def overdue_class(days: Column) -> Column:
    found = F.lit(DEFAULTED)
    for most, name in reversed(OVERDUE_CLASSES):
        found = F.when(days <= most, name).otherwise(found)
    return found


def delinquency(bills: DataFrame, feed: DataFrame) -> DataFrame:
    """Loans and overdue money per month end and overdue class.

    Bills are first summed per loan and due date, payments per loan and month. So the windows
    over one loan hold a row for each day at most, however many bills and events it has.
    """
    billed = billed_amounts(bills).groupBy("loan_id", "due_date").agg(F.sum("cents").alias("billed"))
    days = paid_by_day(feed)
    last_month = F.last_day(F.lit(days.agg(F.max("day")).first()[0]).cast("date"))
    paid = days.groupBy("loan_id", F.last_day("day").alias("month_end")).agg(F.sum("cents").alias("paid"))

    months = billed.withColumn("month_end", F.last_day("due_date")).unionByName(paid, allowMissingColumns=True)
    months = months.groupBy("loan_id", "month_end").agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy("loan_id").orderBy("month_end")

    def running(amount: str) -> Column:
        return F.coalesce(F.sum(amount).over(so_far), F.lit(0))

    changes = months.select(
        "loan_id", "month_end", running("billed").alias("billed"), running("paid").alias("paid"), F.lead("month_end").over(so_far).alias("next_change")
    ).where("billed > 0")

    # From the greatest sum down, the last due date passed before a paid sum is of the first bill that it doesn't cover.
    due = billed.select("loan_id", "due_date", F.sum("billed").over(Window.partitionBy("loan_id").orderBy("due_date")).alias("level"))
    levels = changes.withColumn("level", F.col("paid")).unionByName(due, allowMissingColumns=True)
    downward = Window.partitionBy("loan_id").orderBy(F.desc("level"), F.col("due_date").isNotNull(), "month_end")
    unpaid = levels.withColumn("unpaid_since", F.last("due_date", ignorenulls=True).over(downward)).where("month_end is not null")

    until = F.least(F.coalesce(F.last_day(F.add_months("next_change", -1)), last_month), last_month)
    each = F.when(F.col("month_end") <= until, F.sequence(F.trunc("month_end", "month"), F.trunc(until, "month"), F.expr("interval 1 month")))
    held = unpaid.select("billed", "paid", "unpaid_since", F.explode(each).alias("month")).withColumn("month_end", F.last_day("month"))
    overdue = F.greatest(F.coalesce(F.date_diff("month_end", "unpaid_since"), F.lit(0)), F.lit(0))
    owed = F.greatest(F.col("billed") - F.col("paid"), F.lit(0)).cast("decimal(26,0)")
    return held.groupBy("month_end", overdue_class(overdue).alias("derived_status")).agg(
        F.count("*").alias("loan_count"), (F.sum(owed) / 100).cast("decimal(28,2)").alias("past_due_amount")
    )


def monthly_delinquency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end delinquency of the portfolio, from bills and payments alone."""
    return delinquency(read_table(spark, source_dir, loans.BILLS), read_table(spark, source_dir, loans.STATUS_FEED))


def settled_bills(bills: DataFrame, feed: DataFrame) -> DataFrame:
    """loan_id, due_date and ``settled_on`` of every bill: the day from which on payments always cover it and all before.

    Null if that day has not come. Days and bills of a loan are matched in order of their running
    sums by an as-of lookup, which spreads a loan with very many bills over many tasks.
    """
    own = billed_amounts(bills)
    dates = own.groupBy("loan_id", "due_date").agg(F.sum("cents").alias("of_date"))
    before = F.sum("of_date").over(Window.partitionBy("loan_id").orderBy("due_date")) - F.col("of_date")
    within = F.sum("cents").over(Window.partitionBy("loan_id", "due_date").orderBy("bill_id"))
    levels = own.withColumn("within", within).join(dates.select("loan_id", "due_date", before.alias("before")), ["loan_id", "due_date"])
    levels = levels.select("loan_id", "bill_id", "due_date", (F.col("before") + F.col("within")).alias("level"), F.lit(False).alias("is_day"))

    by_day = Window.partitionBy("loan_id").orderBy("day")
    sums = paid_by_day(feed).withColumn("paid", F.sum("cents").over(by_day))
    lasting = F.min("paid").over(by_day.rowsBetween(0, Window.unboundedFollowing))  # later reversals take back what was covered
    paid = sums.select("loan_id", "day", lasting.alias("level"), F.lit(True).alias("is_day"))
    both = levels.unionByName(paid, allowMissingColumns=True).withColumns(
        {"down": -F.col("level"), "after": (~F.col("is_day")).cast("int"), "newest_first": -F.unix_date("day")}
    )
    found = with_latest(both, ["loan_id"], ["down", "after", "newest_first", "bill_id"], "is_day", ["day"])
    return found.where("not is_day").select("loan_id", "due_date", F.col("latest_day").alias("settled_on"))


def payment_delays(bills: DataFrame, feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Days from due date to settlement, per credit grade and issue year of the loan's latest listing."""
    delays = settled_bills(bills, feed).groupBy("loan_id", F.date_diff("settled_on", "due_date").alias("days")).agg(F.count("*").alias("bills"))
    latest = latest_versions(listings.select("id", *loans.FILE_ORDER, "grade", "issue_d"))
    known = latest.select(F.col("id").alias("loan_id"), "grade", F.year(month_year_date("issue_d")).alias("issue_year"))
    counted = delays.join(known, "loan_id", "left").groupBy("grade", "issue_year", "days").agg(F.sum("bills").alias("bills"))
    settled = F.when(F.col("days").isNotNull(), F.col("bills"))

    def covering(share: float) -> Column:
        return F.min(F.when(F.col("up_to") >= share * F.col("settled"), F.col("days")))

    group = Window.partitionBy("grade", "issue_year")
    ranked = counted.withColumns({"up_to": F.sum(settled).over(group.orderBy(F.asc_nulls_last("days"))), "settled": F.sum(settled).over(group)})
    return ranked.groupBy("grade", "issue_year").agg(
        F.sum("bills").alias("bill_count"),
        F.coalesce(F.sum(settled), F.lit(0)).alias("settled_count"),
        F.coalesce(F.sum(F.when(F.col("days") > 0, F.col("bills"))), F.lit(0)).alias("late_count"),
        (F.sum(F.col("days") * F.col("bills")) / F.sum(settled)).alias("avg_days"),
        covering(0.5).alias("median_days"),
        covering(0.9).alias("p90_days"),
    )


def late_payment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days borrowers take to settle their bills, per credit grade and issue year."""
    bills, feed, listings = (read_table(spark, source_dir, t) for t in (loans.BILLS, loans.STATUS_FEED, loans.LISTINGS))
    return payment_delays(bills, feed, listings)


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the jobs return, for tests.

_MONEY = """
bills AS (
  SELECT DISTINCT bill_id, loan_id, due_date, round(amount_due * 100)::BIGINT AS cents FROM loan_bills
  WHERE amount_due IS NOT NULL AND amount_due::VARCHAR <> 'nan' AND round(amount_due * 100) > 0
),
levels AS (SELECT *, sum(cents) OVER (PARTITION BY loan_id ORDER BY due_date, bill_id) AS level FROM bills),
payments AS (
  SELECT DISTINCT event_id, loan_id, event_time::DATE AS day, round(amount * 100)::BIGINT AS cents FROM loan_status_feed
  WHERE event_type = 'payment' AND amount IS NOT NULL AND amount::VARCHAR <> 'nan'
)"""

MONTHLY_DELINQUENCY_REPORT_SQL = f"""
WITH {_MONEY},
ends AS (
  SELECT last_day(m::DATE) AS month_end
  FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(due_date)) FROM bills), (SELECT max(day) FROM payments), INTERVAL 1 MONTH)) AS m)
),
billed AS (SELECT month_end, loan_id, sum(cents) AS billed FROM ends JOIN bills ON due_date <= month_end GROUP BY ALL),
paid AS (SELECT month_end, loan_id, sum(cents) AS paid FROM ends JOIN payments ON day <= month_end GROUP BY ALL),
owing AS (SELECT b.*, coalesce(paid, 0) AS paid FROM billed b LEFT JOIN paid p ON b.month_end = p.month_end AND b.loan_id = p.loan_id),
late AS (
  SELECT o.month_end, o.loan_id, any_value(billed) AS billed, any_value(paid) AS paid,
         coalesce(max(o.month_end - due_date) FILTER (WHERE level > paid AND due_date <= o.month_end), 0) AS days
  FROM owing o JOIN levels l ON o.loan_id = l.loan_id GROUP BY ALL
)
SELECT month_end, CASE WHEN days = 0 THEN 'Current' WHEN days <= 15 THEN 'In Grace Period' WHEN days <= 30 THEN 'Late (16-30 days)'
                       WHEN days <= 120 THEN 'Late (31-120 days)' ELSE 'Default' END AS derived_status,
       count(*) AS loan_count, (sum(greatest(billed - paid, 0)) / 100)::DECIMAL(28, 2) AS past_due_amount
FROM late GROUP BY ALL
"""

LATE_PAYMENT_PROFILE_SQL = f"""
WITH {_MONEY},
daily AS (SELECT loan_id, day, sum(sum(cents)) OVER (PARTITION BY loan_id ORDER BY day) AS paid FROM payments GROUP BY loan_id, day),
lasting AS (SELECT loan_id, day, min(paid) OVER (PARTITION BY loan_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS paid FROM daily),
settled AS (
  SELECT l.bill_id, l.loan_id, min(day) - any_value(due_date) AS days
  FROM levels l LEFT JOIN lasting p ON l.loan_id = p.loan_id AND p.paid >= l.level GROUP BY ALL
),
latest AS (
  SELECT id, grade, year(try_strptime(issue_d, '%b-%Y'))::INTEGER AS issue_year FROM loan_listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT grade, issue_year, count(*) AS bill_count, count(days) AS settled_count, count(*) FILTER (WHERE days > 0) AS late_count,
       avg(days) AS avg_days, quantile_disc(days, 0.5)::INTEGER AS median_days, quantile_disc(days, 0.9)::INTEGER AS p90_days
FROM settled LEFT JOIN latest ON loan_id = id GROUP BY ALL
"""
