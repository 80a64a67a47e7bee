"""Delimited files read directly with Spark's CSV reader.

All columns are read as text so that missing-value tokens can be mapped exactly
(Spark's reader knows one null token) and types can be inferred by the
warehouse's own rules afterwards. Each record keeps its file and a position in
file order. Records with more fields than the header are caught by an extra
trailing column; strict mode fails on any.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.sources.csv_text import missing_token_to_null

_OVERFLOW = "_extra_fields"


def _headers(spark: SparkSession, path: str, options: dict[str, str]) -> list[tuple[list[str], list[str]]]:
    """Column names of each different header, and the files that begin with it."""
    whole_lines = {**options, "header": "false", "multiLine": "false", "sep": "\u0001", "quote": "\u0000", "escape": "\u0000"}
    lines = spark.read.options(**whole_lines).schema("line string").csv(path)
    begins = lines.select("line", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    first = begins.where("block = 0").groupBy("file").agg(F.min_by("line", "row").alias("line"))
    files: dict[str, list[str]] = {}
    found = []
    for row in first.orderBy("file").collect():
        if options["multiLine"] == "true" and row["line"].count('"') % 2:  # a name holds a line break, so the header goes on
            found.append((spark.read.options(**options).csv(unquote(row["file"])).columns, [row["file"]]))
        else:
            files.setdefault(row["line"], []).append(row["file"])
    return found + [(spark.read.options(**options).csv(spark.sparkContext.parallelize([line], 1)).columns, own) for line, own in files.items()]


def csv_scan(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    header: bool = True,
    encoding: str = "utf-8",
    multiline: bool = False,
    tokens: list[str] = loans.MISSING_TOKENS,
) -> DataFrame:
    """Read delimited files as text columns, tokens as null, with source_file and a file position.

    Each file's values go by its own header; columns that a file lacks are null.

    ``multiline`` allows quoted fields with line breaks; it makes each file a
    single split, so keep it off for files that do not need it.
    """
    options = {
        "sep": delimiter,
        "header": str(header).lower(),
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "multiLine": str(multiline).lower(),
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\u0000",
        "emptyValue": "",
    }

    def read(names: list[str], files: list[str] | None) -> DataFrame:
        schema = ", ".join([f"`{n}` string" for n in names] + [f"`{_OVERFLOW}` string"])
        raw = spark.read.options(**options).schema(schema).csv(path)
        if files is not None:
            raw = raw.where(F.col("_metadata.file_path").isin(files))
        located = raw.select(
            "*",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_row"),
        )
        return located.select(
            "source_file",
            F.struct("source_file", "_block_start", "_row").alias("file_position"),
            F.col(_OVERFLOW).isNotNull().alias("has_extra_fields"),
            *[missing_token_to_null(F.col(f"`{n}`")).alias(n) for n in names],
        )

    headers = _headers(spark, path, options) if header else []
    parts = [read(*h) for h in headers] or [read(spark.read.options(**options).csv(path).columns, None)]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    place, position, extra, *names = rows.columns
    return rows.select(place, position, *[F.col(f"`{n}`") for n in names], extra)


def csv_malformed_files(records: DataFrame, strict: bool = False) -> DataFrame:
    """Records with more fields than their header; strict mode fails on any."""
    bad = records.where("has_extra_fields")
    if strict and bad.limit(1).count():
        raise ValueError("delimited files hold records with more fields than their header")
    return bad
