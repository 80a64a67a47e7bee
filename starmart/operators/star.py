"""Dimensions, key lookups, the fact and the star join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.operators.keys import first_appearance_ids, sequence_ids

#: Largest dimension (rows) that a lookup ships to every task instead of shuffling
#: the fact. Above it the join shuffles both sides and adaptive execution splits
#: skewed keys.
BROADCAST_MAX_ROWS = 1_000_000


def build_dimension(df: DataFrame, key: str, order_cols: list[str], id_col: str, start: int = 0) -> DataFrame:
    """Distinct non-null values of ``key`` with dense ids in order of first appearance."""
    return first_appearance_ids(df, key, order_cols, id_col, start).select(key, id_col)


def date_dimension(dim: DataFrame, date_col: str, id_col: str, lean: bool = False) -> DataFrame:
    """Calendar attributes of the dates of a dimension; ``lean`` keeps date, month, year, id."""
    if lean:
        return dim.select(
            date_col, F.month(date_col).alias("month"), F.year(date_col).alias("year"), id_col
        )
    return dim.select(id_col, date_col, *[c.alias(n) for n, c in calendar_columns(date_col).items()])


def enrich_dimension(dim: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Left-join attribute columns onto a dimension by exact key; unmapped values get nulls."""
    return join_small(dim, attributes, key, "left")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", rows: int | None = None) -> DataFrame:
    """Join a fact-sized frame to a dimension-sized one.

    With ``rows`` (a count the caller already has) at most ``BROADCAST_MAX_ROWS``,
    the small side is broadcast explicitly. Otherwise the choice is Spark's, from
    measured sizes: the planner broadcasts a side whose file or cache statistics
    are under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
    re-checks the actual shuffle size at run time. Beyond that the join
    shuffles both sides, and skewed keys are split by adaptive skew-join handling.
    """
    if rows is not None and rows <= BROADCAST_MAX_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)


def lookup_keys(df: DataFrame, dim: DataFrame, key: str, id_col: str, rows: int | None = None) -> DataFrame:
    """Add ``id_col`` by natural key: row count unchanged, a miss gives null.

    ``rows``: the dimension's counted size, which lets the lookup broadcast it
    explicitly when it is within ``BROADCAST_MAX_ROWS``.
    """
    return join_small(df, dim.select(key, id_col), key, "left", rows=rows)


def fact_identity(
    df: DataFrame, order_cols: list[str], id_col: str = "loan_fact_id", start: int = 1, stable_input: bool = True
) -> DataFrame:
    """A unique increasing id per row in ``order_cols`` order, from ``start``, without gaps.

    ``stable_input``: ``df`` is a scan or a checkpoint, so recomputing it yields the
    same rows in the same order.
    """
    return sequence_ids(df, order_cols, id_col, start, stable_input=stable_input)


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Inner equi-join of the fact to each dimension on its id; orphans drop out."""
    out = fact
    for dim, id_col in dims:
        out = join_small(out, dim, id_col, "inner")
    return out


def orphan_keys(fact: DataFrame, dims: list[tuple[DataFrame, str]], row_id: str = "loan_fact_id") -> DataFrame:
    """Fact rows whose non-null id has no dimension row: (row_id, key_name, key_value)."""
    parts = []
    for dim, id_col in dims:
        orphans = join_small(fact.where(F.col(id_col).isNotNull()), dim.select(id_col), id_col, "left_anti")
        parts.append(
            orphans.select(
                F.col(row_id).cast("bigint").alias(row_id),
                F.lit(id_col).alias("key_name"),
                F.col(id_col).cast("bigint").alias("key_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
