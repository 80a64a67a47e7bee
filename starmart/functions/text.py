"""Column builders for the text fields of loan deliveries.

Everything here is a JVM-side expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Month abbreviations accepted in 'Mon-YYYY' texts, compared case-insensitively.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

#: Datetime pattern of such texts.
MONTH_YEAR = "MMM-yyyy"

#: A plain decimal number: optional sign, digits with an optional fraction (or a
#: bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: An optionally signed digit string.
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def month_year_date(c: str | Column) -> Column:
    """'Dec-2015' (month abbreviation in any case) -> 2015-12-01; null when not in that form."""
    text = _col(c)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.substring(text, 1, 3)))
    well_formed = text.rlike(r"^[A-Za-z]{3}-[0-9]{4}\z") & (month > 0)
    return F.when(
        well_formed,
        F.make_date(F.substring(text, 5, 4).cast("int"), month.cast("int"), F.lit(1)),
    )


def formatted_date(c: str | Column, pattern: str = MONTH_YEAR) -> Column:
    """The date that a text states in Spark's datetime ``pattern``; null when not in that form.

    Month and year alone mean the month's first day, with the month in any case.
    """
    return month_year_date(c) if pattern == MONTH_YEAR else F.try_to_date(_col(c), pattern)


def month_year_date_strict(c: str | Column, field: str = "issue_d") -> Column:
    """As :func:`month_year_date`, but a non-null text that does not parse fails the job."""
    return formatted_date_strict(c, field)


def formatted_date_strict(c: str | Column, field: str, pattern: str = MONTH_YEAR) -> Column:
    """As :func:`formatted_date`, but a non-null text that does not parse fails the job."""
    text = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"unparsable {field} value: "), text))
    return F.coalesce(formatted_date(text, pattern), F.when(text.isNotNull(), failure))


def percent_fraction(c: str | Column, divide_by: float = 100.0) -> Column:
    """' 10.65%' -> 0.1065: trim white space, drop every trailing '%', read a number, divide.

    Null when the text is null or not a number after stripping.
    """
    return marked_number(c, "%", divide_by)


def marked_number(c: str | Column, mark: str, divide_by: float = 1.0) -> Column:
    """'250bp' -> 0.025 for mark 'bp' and 10,000: trim, drop every trailing ``mark``, read a number, divide.

    Null when the text is null or not a number after stripping.
    """
    core = F.regexp_replace(strip_spaces(c), f"({re.escape(mark)})+$", "")
    # Named once, as Spark would run the replacements anew for each mention.
    return F.regexp_extract(core, DECIMAL_NUMBER, 0).try_cast("double") / F.lit(divide_by)


def casefold_text(c: str | Column) -> Column:
    """Unicode-aware lower case, used to compare texts that differ only in case."""
    return F.lower(_col(c))


def normal_form(c: str | Column, collapse_inner: bool = False) -> Column:
    """Trim surrounding white space, optionally collapse inner runs, and case-fold."""
    text = strip_spaces(c)
    if collapse_inner:
        text = F.regexp_replace(text, r"(?U)\s+", " ")
    return casefold_text(text)


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes null; other values pass through."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def full_casefold_normal_form(c: str | Column, collapse_inner: bool = False) -> Column:
    """Trim, optionally collapse inner white space, and apply full Unicode case folding.

    Full folding (``'Straße'`` -> ``'strasse'``) has no JVM built-in, so this is an
    Arrow-batched pandas UDF. Callers apply it to *distinct* raw values only, after
    an aggregation, so its cost follows the number of distinct values, not of rows.
    The function body is self-contained so that it ships to Python workers by value.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def fold(values):
        import re

        import pandas as pd

        def one(v):
            if v is None or (isinstance(v, float) and v != v):
                return None
            t = v.strip()
            if collapse_inner:
                t = re.sub(r"\s+", " ", t)
            return t.casefold()

        return pd.Series([one(v) for v in values], dtype="object")

    return fold(_col(c))
