"""Jobs over the delivered CSV text: records, malformed records, type inference, typing, checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.text import DECIMAL_NUMBER, INTEGER_NUMBER
from starmart.operators.star import join_small
from starmart.sources.csv_text import ParsedCsv, malformed_records, missing_token_to_null, parse_lines, records_by_name
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse


class MalformedInput(ValueError):
    """Strict mode found records with more fields than their header."""


def parsed_deliveries(spark: SparkSession, source_dir: str) -> ParsedCsv:
    return parse_lines(read_table(spark, source_dir, loans.CSV_LINES))


def loan_csv_records(
    spark: SparkSession,
    source_dir: str,
    strict: bool = False,
    warehouse: Warehouse | None = None,
    parsed: ParsedCsv | None = None,
) -> DataFrame:
    """Records of every delivered file, columns mapped by header name, missing tokens as null.

    Records with more fields than their header are left out and written to a
    quarantine table; ``strict`` fails the job instead. ``parsed``: the deliveries, when the
    caller has parsed them already.
    """
    parsed = parsed or parsed_deliveries(spark, source_dir)
    bad = malformed_records(parsed)
    if strict:
        first = bad.limit(1).collect()
        if first:
            raise MalformedInput(f"record with too many fields: {first[0]['source_file']}:{first[0]['line_no']}")
    else:
        (warehouse or Warehouse(spark)).replace("quarantined_csv_records", bad)
    return records_by_name(parsed, loans.CSV_RECORD_COLUMNS)


def csv_malformed_rows(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Records whose field count exceeds their header's; ``strict`` fails on any."""
    bad = malformed_records(parsed_deliveries(spark, source_dir))
    if strict and bad.limit(1).count():
        raise MalformedInput("delivered files hold records with too many fields")
    return bad


# ------------------------------------------------------------------ type inference

#: Texts read as booleans.
BOOLEAN_TEXTS = ["True", "TRUE", "true", "False", "FALSE", "false"]
DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _label(n, n_dt, n_d, n_nn, n_int, n_dec, n_bool) -> Column:
    return (
        F.when(n_dt == n, "datetime64")
        .when(n_d == n, "date")
        .when(n_nn == 0, "floating")
        .when(n_int == n, "integer")
        .when((n_dec == n_nn) & ((n_int < n_nn) | (n_nn < n)), "floating")
        .when(n_bool == n_nn, "boolean")
        .otherwise("string")
    )


def infer_types(parsed: ParsedCsv, tokens: list[str] = loans.MISSING_TOKENS) -> DataFrame:
    """One label per file and header column, from one grouped aggregation per file.

    A null is tested as the text 'nan' for the date labels; prefixes are not
    validated, so '2016-13-45x' is date-like.
    """
    ok = parsed.records.where(F.col("field_count") <= F.col("expected_count"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(parsed.width):
        v = missing_token_to_null(F.get(F.col("fields"), i), tokens)
        as_text = F.coalesce(v, F.lit("nan"))
        aggs += [
            F.count_if(as_text.rlike(DATETIME_PREFIX)).alias(f"_dt{i}"),
            F.count_if(as_text.rlike(DATE_PREFIX)).alias(f"_d{i}"),
            F.count(v).alias(f"_nn{i}"),
            F.count_if(v.rlike(INTEGER_NUMBER)).alias(f"_int{i}"),
            F.count_if(v.rlike(DECIMAL_NUMBER)).alias(f"_dec{i}"),
            F.count_if(v.isin(*BOOLEAN_TEXTS)).alias(f"_bool{i}"),
        ]
    per_file = ok.groupBy("source_file").agg(*aggs)
    files = join_small(parsed.headers.select("source_file", "header", "column_count"), per_file, "source_file", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    cells = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.get(F.col("header"), i).alias("column_name"),
            _label(
                n,
                *[F.coalesce(F.col(f"{p}{i}"), F.lit(0)) for p in ("_dt", "_d", "_nn", "_int", "_dec", "_bool")],
            ).alias("inferred_type"),
        )
        for i in range(parsed.width)
    ]
    exploded = files.select("source_file", "column_count", F.explode(F.array(*cells)).alias("c"))
    return exploded.where(F.col("c.position") <= F.col("column_count")).select(
        "source_file", "c.column_name", F.col("c.position").cast("int").alias("position"), "c.inferred_type"
    )


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return infer_types(parsed_deliveries(spark, source_dir))


# ------------------------------------------------------------------ declared types


def typed_value(name: str, kind: str) -> Column:
    """Strict conversion of one text column; anything not in the exact form becomes null."""
    v = F.col(name)
    if kind == "bigint":
        return F.when(v.rlike(INTEGER_NUMBER), v.try_cast("bigint"))
    if kind == "double":
        return F.when(v.rlike(DECIMAL_NUMBER), v.try_cast("double"))
    if kind == "date":
        return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(v, "yyyy-MM-dd"))
    if kind == "timestamp_ntz":
        return F.when(
            v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
            v.try_cast("timestamp_ntz"),
        )
    return v


def typed_records(records: DataFrame, types: dict[str, str] = loans.CSV_RECORD_TYPES) -> DataFrame:
    return records.select(
        "source_file",
        "line_no",
        *[typed_value(c, types[c]).cast(types[c]).alias(c) if c in types else F.col(c) for c in loans.CSV_RECORD_COLUMNS],
    )


def conversion_failures(records: DataFrame, types: dict[str, str] = loans.CSV_RECORD_TYPES) -> DataFrame:
    """Per typed column: non-null texts that did not convert."""
    one = records.agg(
        *[F.count_if(F.col(c).isNotNull() & typed_value(c, t).isNull()).alias(c) for c, t in types.items()]
    )
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failed_values")) for c in types]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def typed_loan_records(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, parsed: ParsedCsv | None = None
) -> DataFrame:
    """Delivered records in their declared types.

    The table ``conversion_failures`` reports how many texts of each column did not convert.
    """
    wh = warehouse or Warehouse(spark)
    records = wh.replace("csv_records", loan_csv_records(spark, source_dir, warehouse=wh, parsed=parsed))
    wh.replace("conversion_failures", conversion_failures(records))
    return typed_records(records)


# ------------------------------------------------------------------ per-file input contract


def file_contracts(lines: DataFrame, parsed: ParsedCsv, required: list[str] = loans.REQUIRED_FIELDS) -> DataFrame:
    """Per delivered file: records, header width, required names missing, verdict."""
    files = lines.select("source_file").distinct()
    counts = (
        parsed.records.where(F.col("field_count") <= F.col("expected_count"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    heads = parsed.headers.select("source_file", "header", "column_count")
    joined = join_small(join_small(files, heads, "source_file", "left"), counts, "source_file", "left")
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(F.array(*[F.lit(r) for r in required]), lambda r: ~F.array_contains(header, r))
    out = joined.select(
        "source_file",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce(F.col("column_count"), F.lit(0)).cast("int").alias("column_count"),
        missing.alias("missing_required"),
    )
    return out.withColumn(
        "passed", (F.col("record_count") > 0) & (F.col("column_count") > 0) & (F.size("missing_required") == 0)
    )


def csv_input_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_table(spark, source_dir, loans.CSV_LINES)
    return file_contracts(lines, parse_lines(lines))
