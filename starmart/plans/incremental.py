"""Incremental loading: append newly delivered files to an existing star.

State lives in folders under one root, written only by appending new folders:

* ``fact/batch=<id>`` and ``dims/<dimension>/batch=<id>`` hold what a batch added;
* ``loaded/batch=<id>`` records the files a batch loaded, and is written last.

A batch counts only once its ``loaded`` record exists, so a run that stops
part-way leaves folders that readers ignore, and its files are picked up again
by the next run: every batch is loaded entirely or not at all. Existing ids
never change; a new dimension value gets the next id in order of first
appearance (file name, then line). Loading files one per run, several per run,
or all at once gives the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import month_year_date_strict, percent_fraction
from starmart.operators.clean import drop_null_rows
from starmart.operators.keys import first_appearance_ids
from starmart.operators.star import lookup_keys
from starmart.session import materialize, run_id, shared_dir
from starmart.sources.tables import read_table

DIMENSIONS = [
    ("home_ownership", "home_ownership_id"),
    ("loan_status", "loan_status_id"),
    ("issue_d", "issue_d_id"),
]


def first_lines(rows: DataFrame, key: str) -> DataFrame:
    """The first line of each value in each file; a missing line number comes before all others.

    Later steps move these few rows, not the records, most of which may share one value.
    """
    file, line = loans.FILE_ORDER
    return rows.groupBy(key, file).agg(F.min(F.coalesce(line, F.lit(-1))).alias(line))


class IncrementalStar:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- committed state -------------------------------------------------
    def _read(self, rel: str, schema: str) -> DataFrame:
        path = f"{self.root}/{rel}"
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def loaded(self) -> DataFrame:
        return self._read("loaded", "source_file string, batch string")

    def _committed(self, df: DataFrame) -> DataFrame:
        return df.join(self.loaded().select("batch").distinct(), "batch", "left_semi").drop("batch")

    def dimension(self, key: str, id_col: str) -> DataFrame:
        key_type = "date" if key == "issue_d" else "string"
        return self._committed(self._read(f"dims/{key}", f"{key} {key_type}, {id_col} bigint, batch string"))

    def fact(self) -> DataFrame:
        schema = (
            "application_type string, loan_amnt double, funded_amnt double, term string, int_rate double, "
            "installment double, home_ownership_id bigint, loan_status_id bigint, issue_d_id bigint, "
            "source_file string, line_no bigint, batch string"
        )
        return self._committed(self._read("fact", schema))

    # -- one run ---------------------------------------------------------
    def pending_files(self, listings: DataFrame) -> list[str]:
        files = listings.select("source_file").distinct().join(self.loaded(), "source_file", "left_anti")
        return sorted(r[0] for r in files.collect())

    def load_run(self, listings: DataFrame, files: list[str]) -> str | None:
        """Load ``files`` as one batch; returns its id, or None when there is nothing to load."""
        if not files:
            return None
        batch = run_id()
        rows = listings.where(F.col("source_file").isin(*files))
        clean = drop_null_rows(rows.select(*loans.FILE_ORDER, *loans.REQUIRED_FIELDS), loans.REQUIRED_FIELDS)
        clean = materialize(
            clean.withColumns({"issue_d": month_year_date_strict("issue_d"), "int_rate": percent_fraction("int_rate")})
        )
        fact = clean
        new_parts = []
        for key, id_col in DIMENSIONS:
            existing = self.dimension(key, id_col)
            start = int(existing.agg(F.coalesce(F.max(id_col), F.lit(-1))).first()[0]) + 1
            unseen = first_lines(clean, key).join(existing.select(key), key, "left_anti")
            added = first_appearance_ids(unseen, key, list(loans.FILE_ORDER), id_col, start)
            new_parts.append((key, added))
            known = existing.unionByName(added)
            fact = lookup_keys(fact, known, key, id_col, rows=known.count())
        for key, added in new_parts:
            added.write.parquet(f"{self.root}/dims/{key}/batch={batch}")
        fact.select(*loans.FACT_MEASURES, *[i for _, i in DIMENSIONS], *loans.FILE_ORDER).write.parquet(
            f"{self.root}/fact/batch={batch}"
        )
        # The commit record goes last: until it exists the batch is invisible.
        # One file, which appears at once, so that no part of it can be seen alone.
        self.spark.createDataFrame([(f,) for f in files], "source_file string").coalesce(1).write.parquet(
            f"{self.root}/loaded/batch={batch}"
        )
        return batch

    def load_pending(self, listings: DataFrame, files_per_run: int | None = None) -> list[str]:
        """Load every pending file in ascending name order, ``files_per_run`` at a time."""
        batches = []
        while True:
            pending = self.pending_files(listings)
            if not pending:
                return batches
            chunk = pending if files_per_run is None else pending[:files_per_run]
            batches.append(self.load_run(listings, chunk))


def default_incremental_root(spark: SparkSession, source_dir: str) -> str:
    """The state of one source of deliveries, which later runs take up again."""
    return f"{shared_dir(spark).rstrip('/')}/starmart_incremental/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def incremental_loan_append(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Append every not-yet-loaded delivery file to the star and return the resulting fact."""
    star = IncrementalStar(spark, root or default_incremental_root(spark, source_dir))
    star.load_pending(read_table(spark, source_dir, loans.LISTINGS), files_per_run)
    return star.fact().select(*loans.FACT_MEASURES, *[i for _, i in DIMENSIONS])


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect): appending every file in name order gives the
# same fact as numbering each dimension by first appearance over all complete rows.

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

INCREMENTAL_LOAN_APPEND_SQL = f"""
WITH c AS (
  SELECT *, make_date(CAST(substr(issue_d, 5, 4) AS INTEGER), list_position({_MONTHS}, lower(substr(issue_d, 1, 3))), 1) AS d,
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
