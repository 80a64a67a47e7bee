"""Table maintenance: statistics for the optimizer and reclustering on an access path."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.profile import approx_distinct
from starmart.sources.warehouse import Warehouse

#: Rough bytes per value by type, used only to size output files.
_WIDTH = {
    T.BooleanType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampNTZType: 8,
    T.TimestampType: 8,
    T.DecimalType: 16,
    T.StringType: 20,
}


def column_statistics(table: str, df: DataFrame) -> DataFrame:
    """One row per column: exact row and null counts, min and max as text, estimated distinct count.

    A single aggregation per table; the distinct estimate is a mergeable HLL sketch.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, n in enumerate(names):
        c = F.col(n)
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.min(c).cast("string").alias(f"_lo{i}"),
            F.max(c).cast("string").alias(f"_hi{i}"),
            approx_distinct(df, n).alias(f"_d{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(n).alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.col(f"_lo{i}").alias("min_value"),
            F.col(f"_hi{i}").alias("max_value"),
            F.col(f"_d{i}").cast("double").alias("distinct_count"),
        )
        for i, n in enumerate(names)
    ]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def analyze(warehouse: Warehouse, table: str) -> None:
    """Record table and column statistics in the catalog for cost-based planning."""
    warehouse.spark.sql(f"ANALYZE TABLE {warehouse.name(table)} COMPUTE STATISTICS FOR ALL COLUMNS")


def estimated_row_bytes(df: DataFrame) -> int:
    total = 0
    for f in df.schema.fields:
        total += next((w for t, w in _WIDTH.items() if isinstance(f.dataType, t)), 16)
    return max(total, 1)


def recluster(
    warehouse: Warehouse,
    table: str,
    by: list[str],
    target_file_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Rewrite ``table`` range-partitioned and sorted on ``by``, then swap it in.

    Files cover contiguous ranges of ``by`` (so min/max statistics skip whole
    files for range filters) and hold about ``target_file_bytes`` each. The new
    version is written beside the one being read, then the catalog is re-pointed.
    """
    current = warehouse.read(table)
    rows = current.count()
    row_bytes = estimated_row_bytes(current)
    files = max(1, math.ceil(rows * row_bytes / target_file_bytes))
    rows_per_file = max(1, target_file_bytes // row_bytes)
    ordered = current.repartitionByRange(files, *by).sortWithinPartitions(*by)
    path = warehouse.location(table)
    ordered.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    warehouse.point(table, path)
    return warehouse.read(table)
