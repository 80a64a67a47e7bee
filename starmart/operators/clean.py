"""Data-dependent column pruning, incomplete-row removal and text parsing.

Pruning changes which columns exist, so it needs one profiling action: the
null counts of every column come back to the driver as one row, the driver picks
the surviving columns, and everything after that is a single lazy projection
and filter over the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import formatted_date, formatted_date_strict, marked_number
from starmart.operators.profile import null_counts


@dataclass(frozen=True)
class PruningPlan:
    rows: int
    null_count: dict[str, int]
    max_null_pct: float
    max_null_count: int | None

    def pct(self, name: str) -> float | None:
        return 100.0 * self.null_count[name] / self.rows if self.rows else None

    def kept_by_pct(self, name: str) -> bool:
        pct = self.pct(name)
        return pct is None or pct <= self.max_null_pct

    def kept_by_count(self, name: str) -> bool:
        return self.max_null_count is None or self.null_count[name] <= self.max_null_count

    def kept(self) -> list[str]:
        return [n for n in self.null_count if self.kept_by_pct(n) and self.kept_by_count(n)]


def plan_pruning(df: DataFrame, max_null_pct: float = 30.0, max_null_count: int | None = 26) -> PruningPlan:
    """Profile nulls once (NaN counts as null) and decide which columns survive."""
    rows, counts = null_counts(df)
    return PruningPlan(rows, counts, max_null_pct, max_null_count)


def prune_by_null_pct(df: DataFrame, max_pct: float = 30.0) -> DataFrame:
    """Keep columns at most ``max_pct`` percent null, in their original order."""
    return df.select(*plan_pruning(df, max_pct, None).kept())


def prune_by_null_count(df: DataFrame, max_nulls: int | None = 26) -> DataFrame:
    """Keep columns with at most ``max_nulls`` nulls (an absolute count)."""
    return df.select(*plan_pruning(df, 100.0, max_nulls).kept())


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any of ``columns`` (default: all)."""
    return df.na.drop(how="any", subset=columns or df.columns)


def select_available(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def parse_fields(df: DataFrame, dates: Mapping[str, str], numbers: Mapping[str, tuple[str, float]], strict: bool = True) -> DataFrame:
    """Parse date texts and marked numbers in place, each column in its own form; absent fields are skipped.

    ``dates``: the datetime pattern of each date column. ``numbers``: the mark that a column's values end
    with, and what they are divided by. Only text columns are parsed: others are typed already.
    A text that doesn't fit becomes null; with ``strict``, a date that doesn't fit fails the job.
    """
    texts = {name for name, kind in df.dtypes if kind == "string"}
    parsed = {
        name: formatted_date_strict(name, name, pattern) if strict else formatted_date(name, pattern)
        for name, pattern in dates.items()
        if name in texts
    }
    parsed |= {name: marked_number(name, mark, divisor) for name, (mark, divisor) in numbers.items() if name in texts}
    return df.withColumns(parsed) if parsed else df


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows for which ``predicate`` is true; a null result never matches."""
    return df.where(F.coalesce(predicate, F.lit(False)))
