"""Delimited text delivered as a table of lines, parsed into records on Spark.

Input: one row per physical line, ``(source_file, line_no, line)``. A file is its
lines in ``line_no`` order. Its header is the first line starting with the
header prefix; earlier lines are notes. Fields are comma-separated, double
quotes enclose fields, ``""`` is a literal quote, and a quoted field may hold
commas and line breaks.

How it scales:

* A line continues the previous record exactly when the number of quote
  characters before it (after the header) is odd. That running count is a
  prefix sum over each file, computed in fixed-size blocks of lines: a window
  per block (bounded by the block size, whatever the file size), block totals,
  and a running sum over the much smaller block table. No file is ever handled
  by a single task.
* Most lines are complete records on their own and are parsed directly; only
  lines of multi-line records are grouped by their record's first line.
* Field splitting is ``from_csv`` (JVM-side, inside codegen); the field count is
  a regex over the record with quoted sections removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import loans
from starmart.operators.star import join_small
from starmart.session import materialize

#: Lines per block of the prefix-sum computation.
BLOCK_LINES = 1 << 16

#: A quoted section. Possessive quantifiers keep the regex engine from recursing
#: once per character, which overflows the stack on very long quoted fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass
class ParsedCsv:
    """Records and file headers of a set of delivered files."""

    headers: DataFrame  # source_file, header_line_no, header (array<string>), column_count
    records: DataFrame  # source_file, line_no, fields (array<string>), field_count, expected_count
    width: int  # number of fields parsed per record
    files: int | None = None  # counted rows of ``headers`` (one per file), for broadcast joins


def quote_count(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def field_count(c: Column) -> Column:
    """Separators outside quoted sections, plus one."""
    bare = F.regexp_replace(c, _QUOTED, "")
    return (F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1).cast("int")


def split_fields(c: Column, width: int) -> Column:
    """The first ``width`` fields of a record as an array (missing fields are null)."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(c, schema, _CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def file_headers(lines: DataFrame, prefix: str = "id,") -> DataFrame:
    """Per file: the first line starting with ``prefix`` (small: one row per file)."""
    first = lines.where(F.col("line").startswith(prefix)).groupBy("source_file").agg(
        F.min(F.struct("line_no", "line")).alias("_h")
    )
    return first.select(
        "source_file",
        F.col("_h.line_no").alias("header_line_no"),
        F.col("_h.line").alias("header_text"),
        field_count(F.col("_h.line")).alias("column_count"),
    )


def _block_summary(blocked: DataFrame) -> DataFrame:
    """Per (file, block), from a light projection without the line text.

    A block's effect on later blocks depends only on the quote parity entering it,
    so both cases are summarised: total quotes mod 2, and the last line that starts
    a record when the block is entered outside quotes (``_start_even``) or inside
    them (``_start_odd``). Then a running pass over the (small) block table gives
    each block the parity entering it and the last record start before it.
    """
    light = blocked.select("source_file", "_block", "line_no", "_q")
    w = Window.partitionBy("source_file", "_block").orderBy("line_no")
    local = light.withColumn("_p", F.coalesce(F.sum("_q").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2)
    per_block = local.groupBy("source_file", "_block").agg(
        (F.sum("_q") % 2).alias("_q_total"),
        F.max(F.when(F.col("_p") == 0, F.col("line_no"))).alias("_start_even"),
        F.max(F.when(F.col("_p") == 1, F.col("line_no"))).alias("_start_odd"),
    )
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    with_carry = per_block.withColumn("_q_carry", F.coalesce(F.sum("_q_total").over(before), F.lit(0)) % 2)
    last_start = F.when(F.col("_q_carry") == 0, F.col("_start_even")).otherwise(F.col("_start_odd"))
    return with_carry.withColumn("_last_start", last_start).select(
        "source_file",
        "_block",
        "_q_carry",
        F.max("_last_start").over(before).alias("_s_carry"),
    )


def _prefix_in_blocks(body: DataFrame) -> DataFrame:
    """Add ``_odd_before`` (inside quotes at line start), ``_q`` (line's quote parity), ``_start``.

    One windowed pass over the full lines, partitioned by (file, block) so no task
    holds more than a block; block-level carries come from ``_block_summary``.
    """
    blocked = body.withColumns(
        {
            "_block": F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).cast("bigint"),
            "_q": (quote_count(F.col("line")) % 2).cast("int"),
        }
    )
    summary = _block_summary(blocked)
    joined = join_small(blocked, summary, ["source_file", "_block"], "inner")
    w = Window.partitionBy("source_file", "_block").orderBy("line_no")
    prior = F.coalesce(F.sum("_q").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = joined.withColumn("_odd_before", ((prior + F.col("_q_carry")) % 2) == 1)
    local_start = F.max(F.when(~F.col("_odd_before"), F.col("line_no"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("_start", F.coalesce(local_start, F.col("_s_carry")))


def parse_lines(lines: DataFrame, prefix: str = "id,", width: int | None = None) -> ParsedCsv:
    """Split delivered lines into records with their raw field texts."""
    # One row per file, used three times below: keep it instead of rescanning every line,
    # and count it so the joins can broadcast it with a proven size.
    headers = materialize(file_headers(lines, prefix), stable=True)
    stats = headers.agg(F.count(F.lit(1)), F.coalesce(F.max("column_count"), F.lit(1))).first()
    files = int(stats[0])
    width = max(int(stats[1]) if width is None else width, 1)
    body = join_small(
        lines.select("source_file", "line_no", "line"),
        headers.select("source_file", "header_line_no"),
        "source_file",
        "inner",
        rows=files,
    ).where(F.col("line_no") > F.col("header_line_no"))
    marked = _prefix_in_blocks(body.drop("header_line_no"))
    single = marked.where(~F.col("_odd_before") & (F.col("_q") == 0)).select("source_file", "line_no", F.col("line").alias("text"))
    multi = (
        marked.where(F.col("_odd_before") | (F.col("_q") == 1))
        .groupBy("source_file", F.col("_start").alias("line_no"))
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
        .select("source_file", "line_no", F.array_join(F.col("_parts.line"), "\n").alias("text"))
    )
    texts = single.unionByName(multi).where(F.col("text") != "")
    # Derived from the cached header rows (one per file), so it costs nothing to recompute.
    header_fields = headers.select(
        "source_file",
        "header_line_no",
        "column_count",
        F.slice(split_fields(F.col("header_text"), width), 1, F.col("column_count")).alias("header"),
    )
    expected = header_fields.select("source_file", F.col("column_count").alias("expected_count"))
    records = join_small(texts, expected, "source_file", "inner", rows=files).select(
        "source_file",
        "line_no",
        split_fields(F.col("text"), width).alias("fields"),
        field_count(F.col("text")).alias("field_count"),
        "expected_count",
    )
    return ParsedCsv(headers=header_fields, records=records, width=width, files=files)


def missing_token_to_null(c: Column, tokens: list[str] = loans.MISSING_TOKENS) -> Column:
    """Null for a missing-value token (exact, case-sensitive), else the text unchanged."""
    return F.when(~c.isin(*tokens), c)


def records_by_name(parsed: ParsedCsv, columns: list[str], tokens: list[str] = loans.MISSING_TOKENS) -> DataFrame:
    """Well-formed records (no more fields than the header) with columns mapped by header name.

    Each column's place is looked up once per file, not once per record.
    """
    ok = parsed.records.where(F.col("field_count") <= F.col("expected_count"))
    places = []
    for i, name in enumerate(columns):
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        places.append(F.when(pos > 0, pos - 1).alias(f"_place{i}"))
    with_places = join_small(ok, parsed.headers.select("source_file", *places), "source_file", "inner", rows=parsed.files)
    cols = [
        missing_token_to_null(F.get(F.col("fields"), F.col(f"_place{i}")), tokens).alias(name) for i, name in enumerate(columns)
    ]
    return with_places.select("source_file", F.col("line_no").cast("bigint"), *cols)


def malformed_records(parsed: ParsedCsv) -> DataFrame:
    """Records with more fields than their file's header."""
    return parsed.records.where(F.col("field_count") > F.col("expected_count")).select(
        "source_file", F.col("line_no").cast("bigint"), F.col("field_count").cast("int"), F.col("expected_count").cast("int")
    )
