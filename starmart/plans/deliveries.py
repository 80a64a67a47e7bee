"""What each delivery brings that the ones before did not: alerts, shifted figures, columns that cost records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import percent_fraction
from starmart.operators.clean import PruningPlan
from starmart.operators.profile import missing, present
from starmart.operators.quality import rounded_percent
from starmart.plans.csv_loads import typed_loan_records
from starmart.plans.refresh import flagged_raw_rows
from starmart.session import materialize
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse

#: Category columns watched for new values, and the alert that each raises.
WATCHED_CATEGORIES = {"home_ownership": "new_home_ownership", "loan_status": "new_loan_status"}
#: Percent of flawed records in a delivery above which it raises an alert.
MAX_ISSUE_PCT = 5.0


def sparse_columns(listings: DataFrame, max_null_pct: float = 30.0) -> DataFrame:
    """Columns more than ``max_null_pct`` percent null in a file, but not in the file before."""
    names = listings.columns
    files = listings.groupBy("source_file").agg(F.count("*").alias("rows"), *[F.count_if(missing(listings, c)).alias(f"nulls_{i}") for i, c in enumerate(names)])
    cells = F.array(*[F.struct(F.lit(c).alias("subject"), F.col(f"nulls_{i}").alias("nulls")) for i, c in enumerate(names)])
    columns = files.select("source_file", "rows", F.inline(cells)).withColumn("observed", F.col("nulls") * 100 / F.col("rows"))
    before = F.lag("observed").over(Window.partitionBy("subject").orderBy("source_file"))
    found = columns.withColumn("before", before).where((F.col("observed") > max_null_pct) & (F.col("before") <= max_null_pct))
    return found.select("source_file", F.lit("sparse_column").alias("alert"), "subject", "observed")


def new_values(listings: DataFrame, column: str, alert: str) -> DataFrame:
    """Values of a column that no earlier file holds, with their rows in the file that brings them."""
    counts = listings.where(F.col(column).isNotNull()).groupBy(column, "source_file").agg(F.count("*").alias("rows"))
    first = counts.groupBy(column).agg(F.min(F.struct("source_file", "rows")).alias("first"))
    return first.select("first.source_file", F.lit(alert).alias("alert"), F.col(column).alias("subject"), F.col("first.rows").cast("double").alias("observed"))


def flawed_files(listings: DataFrame, max_pct: float = MAX_ISSUE_PCT) -> DataFrame:
    """Files in which more than ``max_pct`` percent of the records break a business rule."""
    files = flagged_raw_rows(listings).groupBy("source_file").agg(F.count("*").alias("rows"), F.count_if("has_data_issues").alias("flawed"))
    share = files.select("source_file", F.lit("issue_rate").alias("alert"), F.lit("rows").alias("subject"), rounded_percent("flawed", "rows").cast("double").alias("observed"))
    return share.where(F.col("observed") > max_pct)


def alerts_of(listings: DataFrame) -> DataFrame:
    """All alerts of all deliveries; the first file has none before it, so only its flawed records count.

    Files are compared in order of their names. Records that name no file are left out.
    """
    known = listings.where("source_file is not null")
    first = known.agg(F.min("source_file")).first()[0]
    news = reduce(DataFrame.union, [new_values(known, column, alert) for column, alert in WATCHED_CATEGORIES.items()])
    return sparse_columns(known).union(news.where(F.col("source_file") > F.lit(first))).union(flawed_files(known))


def delivery_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that need a look: columns turned sparse, categories never seen before, many flawed records."""
    return alerts_of(read_table(spark, source_dir, loans.LISTINGS))


# ------------------------------------------------------------------ shifted figures

#: Bins of equal share that a distribution is cut into, and the least share that a bin counts with.
BINS = 10
LEAST_SHARE = 0.0001


def watched_figures(listings: DataFrame) -> dict[str, Column]:
    """Figures whose distribution is compared between deliveries; NaN counts as null."""
    numbers = {c: present(listings, c) for c in ("loan_amnt", "annual_inc", "dti")}
    return numbers | {c: percent_fraction(c) for c in ("int_rate", "revol_util")}


def _by_bin(values: DataFrame, *keys: str) -> DataFrame:
    """``bins``: the number of values in each bin, given each value's ``cuts``."""
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    binned = values.withColumn("bin", F.when(F.col("value").isNotNull(), below))
    in_bin = [F.coalesce(F.sum(F.when(F.col("bin") == b, F.col("rows"))), F.lit(0)) for b in range(BINS)]
    return binned.groupBy(*keys).agg(F.array(*in_bin).alias("bins"))


def drift(listings: DataFrame, figures: dict[str, Column]) -> DataFrame:
    """Population stability index of each figure in each file, against the file before.

    Rows are first reduced to counts of equal values. Cut points are exact, from running sums of
    these counts, and small: nine numbers for each file and figure.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), v.cast("double").alias("value")) for c, v in figures.items()])
    each = listings.where("source_file is not null").select("source_file", F.inline(cells))
    values = materialize(each.groupBy("source_file", "column_name", "value").agg(F.count("*").alias("rows")), stable=True)

    keys = ["source_file", "column_name"]
    totals = values.groupBy(*keys).agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("value_count"))
    up_to = F.sum("rows").over(Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = values.where("value is not null").withColumn("up_to", up_to).join(totals, keys)
    cuts = ranked.groupBy(*keys).agg(
        F.array(*[F.min(F.when(F.col("up_to") * BINS >= F.col("value_count") * k, F.col("value"))) for k in range(1, BINS)]).alias("cuts")
    )
    in_order = Window.partitionBy("column_name").orderBy("source_file")
    files = materialize(totals.join(cuts, keys, "left").withColumn("next_file", F.lead("source_file").over(in_order)), stable=True)

    own = _by_bin(values.join(files.select(*keys, "cuts", "next_file"), keys), "next_file", "column_name")
    earlier = own.select(F.col("next_file").alias("source_file"), "column_name", F.col("bins").alias("earlier_bins"))
    following = files.where("next_file is not null").select(F.col("next_file").alias("source_file"), "column_name", "cuts", F.col("value_count").alias("earlier_count"))
    here = _by_bin(values.join(following, keys), *keys, "earlier_count").join(totals, keys).join(earlier, keys)

    def share(rows: Column, total: str) -> Column:
        return F.greatest(rows / F.col(total), F.lit(LEAST_SHARE))

    moved = F.zip_with("bins", "earlier_bins", lambda n, m: (share(n, "value_count") - share(m, "earlier_count")) * F.ln(share(n, "value_count") / share(m, "earlier_count")))
    index = F.when((F.col("value_count") > 0) & (F.col("earlier_count") > 0), F.aggregate(moved, F.lit(0.0), lambda a, b: a + b))
    return here.select("source_file", "column_name", "value_count", index.alias("psi"))


def delivery_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the key figures of each delivery have moved from the delivery before."""
    listings = read_table(spark, source_dir, loans.LISTINGS)
    return drift(listings, watched_figures(listings))


# ------------------------------------------------------------------ records lost to nulls


def row_loss(records: DataFrame, max_null_pct: float = 30.0) -> DataFrame:
    """For each column that pruning keeps: records in which it is null, and those in which no other kept column is.

    Records are read once and counted by the set of columns that are null in them. What follows,
    which columns are kept included, comes from these counts.
    """
    nulls = F.array_compact(F.array(*[F.when(missing(records, c), F.lit(c)) for c in records.columns]))
    sets = materialize(records.groupBy(nulls.alias("nulls")).agg(F.count("*").alias("rows")), stable=True)

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    total, *counts = sets.agg(rows_where(F.lit(True)), *[rows_where(F.array_contains("nulls", c)) for c in records.columns]).first()
    kept = [c for c in PruningPlan(total, dict(zip(records.columns, counts)), max_null_pct, None).kept()]
    losing = sets.select("rows", F.array_intersect("nulls", F.array(*map(F.lit, kept))).alias("nulls"))
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            rows_where(F.array_contains("nulls", c)).alias("null_records"),
            rows_where(F.col("nulls") == F.array(F.lit(c))).alias("sole_cause_records"),
        )
        for c in kept
    ]
    return losing.agg(F.array(*cells).alias("columns")).select(F.inline("columns"))


def csv_row_loss_by_column(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Why delivered records are missing from the warehouse: the columns whose nulls drop them."""
    return row_loss(typed_loan_records(spark, source_dir, warehouse))


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) stating what the jobs return, for tests.

_FRACTION_SQL = "try_cast(regexp_replace(trim({0}), '%+$', '') AS DOUBLE) / 100"


def _sparse_sql() -> str:
    floating = {n for n, kind in loans.LISTING_COLUMNS if kind == "double"}
    counts = " UNION ALL ".join(
        f"SELECT source_file, '{n}' AS subject, 100.0 * count(*) FILTER (WHERE \"{n}\" IS NULL{f' OR {n}::VARCHAR = ' + chr(39) + 'nan' + chr(39) if n in floating else ''}) / count(*) AS pct FROM l GROUP BY source_file"
        for n, _ in loans.LISTING_COLUMNS
    )
    return f"SELECT *, lag(pct) OVER (PARTITION BY subject ORDER BY source_file) AS before FROM ({counts})"


DELIVERY_ALERTS_SQL = f"""
WITH l AS (SELECT * FROM loan_listings WHERE source_file IS NOT NULL),
categories AS (
  SELECT source_file, 'new_home_ownership' AS alert, home_ownership AS subject FROM l
  UNION ALL SELECT source_file, 'new_loan_status', loan_status FROM l
),
news AS (
  SELECT source_file, alert, subject, count(*) AS n FROM categories WHERE subject IS NOT NULL GROUP BY source_file, alert, subject
  QUALIFY row_number() OVER (PARTITION BY alert, subject ORDER BY source_file) = 1
),
flawed AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (WHERE (loan_amnt::VARCHAR <> 'nan' AND loan_amnt <= 0) OR (funded_amnt::VARCHAR <> 'nan' AND funded_amnt <= 0)
    OR (funded_amnt::VARCHAR <> 'nan' AND loan_amnt::VARCHAR <> 'nan' AND funded_amnt > loan_amnt) OR {_FRACTION_SQL.format("int_rate")} NOT BETWEEN 0 AND 1
    OR (installment::VARCHAR <> 'nan' AND installment <= 0)) AS bad
  FROM l GROUP BY source_file
)
SELECT source_file, 'sparse_column' AS alert, subject, pct::DOUBLE AS observed FROM ({_sparse_sql()}) WHERE pct > 30 AND before <= 30
UNION ALL SELECT source_file, alert, subject, n::DOUBLE FROM news WHERE source_file > (SELECT min(source_file) FROM l)
UNION ALL SELECT source_file, 'issue_rate', 'rows', floor(bad * 10000 / n + 0.5) / 100 FROM flawed WHERE floor(bad * 10000 / n + 0.5) / 100 > 5
"""

DELIVERY_DRIFT_SQL = f"""
WITH cells AS (
  UNPIVOT (SELECT source_file, coalesce(loan_amnt, 'nan') AS loan_amnt, coalesce(annual_inc, 'nan') AS annual_inc, coalesce(dti, 'nan') AS dti,
                  coalesce({_FRACTION_SQL.format("int_rate")}, 'nan') AS int_rate, coalesce({_FRACTION_SQL.format("revol_util")}, 'nan') AS revol_util
           FROM loan_listings WHERE source_file IS NOT NULL)
  ON loan_amnt, annual_inc, dti, int_rate, revol_util INTO NAME column_name VALUE value
),
files AS (
  SELECT source_file, column_name, lag(source_file) OVER (PARTITION BY column_name ORDER BY source_file) AS earlier,
         count(*) FILTER (WHERE value::VARCHAR <> 'nan') AS n
  FROM cells GROUP BY source_file, column_name
),
ranked AS (
  SELECT source_file, column_name, value, row_number() OVER w AS place, count(*) OVER (PARTITION BY source_file, column_name) AS n
  FROM cells WHERE value::VARCHAR <> 'nan' WINDOW w AS (PARTITION BY source_file, column_name ORDER BY value)
),
cuts AS (SELECT source_file, column_name, k, min(value) AS cut FROM ranked, range(1, 10) t(k) WHERE place * 10 >= n * k GROUP BY ALL),
lists AS (SELECT source_file, column_name, list(cut) AS cuts FROM cuts GROUP BY ALL),
bins AS (
  SELECT f.source_file, f.column_name, len(list_filter(cuts, lambda c: c < value)) AS bin,
         count(*) FILTER (WHERE r.source_file = f.source_file) AS here, count(*) FILTER (WHERE r.source_file = f.earlier) AS before
  FROM files f JOIN lists l ON l.source_file = f.earlier AND l.column_name = f.column_name
  JOIN ranked r ON r.column_name = f.column_name AND r.source_file IN (f.source_file, f.earlier) GROUP BY ALL
),
shares AS (
  SELECT f.source_file, f.column_name, any_value(f.n) AS n, any_value(e.n) AS earlier_n,
         list(struct_pack(p := greatest(here / f.n, 0.0001), q := greatest(before / e.n, 0.0001))) FILTER (WHERE bin IS NOT NULL) AS pairs
  FROM files f JOIN files e ON e.source_file = f.earlier AND e.column_name = f.column_name
  LEFT JOIN bins b ON b.source_file = f.source_file AND b.column_name = f.column_name GROUP BY ALL
)
SELECT source_file, column_name, n AS value_count,
       CASE WHEN n > 0 AND earlier_n > 0 THEN list_sum(list_transform(pairs, lambda s: (s.p - s.q) * ln(s.p / s.q))) END AS psi
FROM shares
"""
