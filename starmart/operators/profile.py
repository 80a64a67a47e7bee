"""Column profiles computed in one pass: nulls, distinct values, sizes.

Each profile is a single ungrouped aggregation (partial aggregates per task, one
tiny final merge), then an explode of one struct per column into rows. Only the
one-row aggregate ever reaches the driver, and only when a caller needs it to
plan a later step (column pruning).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN in a floating column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The value, with floating NaN turned into null."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_floating(df, name) else c


def _rows_per_column(agg_row: DataFrame, fields: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    structs = [F.struct(*[col.alias(alias) for alias, col in parts]) for _, parts in fields]
    return agg_row.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, position (1-based), null_count, null_pct for every column."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(missing(df, n)).alias(f"_n{i}") for i, n in enumerate(names)
    ]
    one = df.agg(*aggs)
    fields = [
        (
            n,
            [
                ("column_name", F.lit(n)),
                ("position", F.lit(i + 1).cast("int")),
                ("null_count", F.col(f"_n{i}").cast("bigint")),
                ("null_pct", F.try_divide(F.col(f"_n{i}") * F.lit(100.0), F.col("_rows"))),
            ],
        )
        for i, n in enumerate(names)
    ]
    return _rows_per_column(one, fields)


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and null count per column, computed in one job (driver gets one row)."""
    names = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(df, n)).alias(f"_n{i}") for i, n in enumerate(names)]
    ).first()
    return int(row["_rows"]), {n: int(row[f"_n{i}"]) for i, n in enumerate(names)}


def distinct_value_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null (and non-NaN) values per column.

    Each column is read and reduced by itself, so no row is copied once per column.
    """
    each = [
        df.select(present(df, n).alias("value")).distinct().agg(F.count("value").alias("distinct_count")).select(F.lit(n).alias("column_name"), "distinct_count")
        for n in df.columns
    ]
    return reduce(DataFrame.union, each)


#: log2 of the number of HLL buckets: 2**14 buckets give about 0.8% standard error.
SKETCH_LG_K = 14


def sketch_input(df: DataFrame, name: str) -> Column:
    """A value the HLL sketch accepts: integers as they are, other types hashed (the sketch skips empty text)."""
    value = present(df, name)
    kind = df.schema[name].dataType
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return value
    return F.when(value.isNotNull(), F.xxhash64(value))


def approx_distinct(df: DataFrame, name: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-null values of one column from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, name), lg_k)).cast("double")


def approx_column_cardinality(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-null values per column (HLL sketches, NaN not counted).

    Each column's sketch is a few kilobytes and merges across tasks, so the cost is
    one pass over the data however wide or long the table is.
    """
    names = df.columns
    one = df.agg(*[approx_distinct(df, n, lg_k).alias(f"_d{i}") for i, n in enumerate(names)])
    fields = [
        (n, [("column_name", F.lit(n)), ("approx_distinct", F.col(f"_d{i}"))]) for i, n in enumerate(names)
    ]
    return _rows_per_column(one, fields)


def size_profile(df: DataFrame) -> DataFrame:
    """Logical bytes per column: UTF-8 bytes of text values, 8 bytes per other value."""
    names = df.columns

    def nbytes(n: str) -> Column:
        if isinstance(df.schema[n].dataType, T.StringType):
            return F.coalesce(F.sum(F.octet_length(F.col(n))), F.lit(0)).cast("bigint")
        return (F.count(F.col(n)) * 8).cast("bigint")

    one = df.agg(*[nbytes(n).alias(f"_b{i}") for i, n in enumerate(names)])
    total = sum((F.col(f"_b{i}") for i in range(len(names))), F.lit(0).cast("bigint"))
    one = one.withColumn("_total", total)
    fields = [
        (
            n,
            [
                ("column_name", F.lit(n)),
                ("logical_bytes", F.col(f"_b{i}")),
                ("share", F.try_divide(F.col(f"_b{i}").cast("double"), F.col("_total").cast("double"))),
            ],
        )
        for i, n in enumerate(names)
    ]
    return _rows_per_column(one, fields)


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """non_null_count, positive_count, min, max and mean of one numeric column (nulls ignored)."""
    c = present(df, column)
    return df.agg(
        F.count(c).alias("non_null_count"),
        F.count_if(c > 0).alias("positive_count"),
        F.min(c).cast("double").alias("min_amount"),
        F.max(c).cast("double").alias("max_amount"),
        F.try_divide(F.sum(c.cast("decimal(38,10)")).cast("double"), F.count(c).cast("double")).alias("mean_amount"),
    )
