"""Calendar and fiscal attributes of a date column, as plain Column expressions.

Conventions: US English names, weeks start on Sunday and week 1 is the week that
holds 1 January, the fiscal year starts in April and is named for the calendar
year in which it starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(d: str | Column) -> dict[str, Column]:
    d = _col(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }


def date_names(d: str | Column) -> dict[str, Column]:
    d = _col(d)
    return {"month_name": F.date_format(d, "MMMM"), "day_name": F.date_format(d, "EEEE")}


def week_of_year_sunday(d: str | Column) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday (1 to 54)."""
    d = _col(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def date_ordinals(d: str | Column) -> dict[str, Column]:
    d = _col(d)
    return {"day_of_year": F.dayofyear(d), "week_of_year": week_of_year_sunday(d)}


def period_end_flags(d: str | Column) -> dict[str, Column]:
    d = _col(d)
    month_end = d == F.last_day(d)
    return {
        "is_weekend": F.dayofweek(d).isin(1, 7).cast("int"),
        "is_month_end": month_end.cast("int"),
        "is_quarter_end": (month_end & F.month(d).isin(3, 6, 9, 12)).cast("int"),
        "is_year_end": ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).cast("int"),
    }


def fiscal_calendar(d: str | Column, start_month: int = FISCAL_START_MONTH) -> dict[str, Column]:
    d = _col(d)
    month = F.month(d)
    return {
        "fiscal_year": F.when(month >= start_month, F.year(d)).otherwise(F.year(d) - 1).cast("int"),
        "fiscal_quarter": (F.floor(F.pmod(month - start_month, F.lit(12)) / 3) + 1).cast("int"),
    }


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """All attributes of the warehouse date dimension, in their declared order."""
    cols: dict[str, Column] = {}
    for part in (date_parts(d), date_names(d), date_ordinals(d), period_end_flags(d), fiscal_calendar(d)):
        cols.update(part)
    return cols


def with_calendar(df, date_col: str):
    """Append every calendar attribute of ``date_col``."""
    return df.withColumns(calendar_columns(date_col))
