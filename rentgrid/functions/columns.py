"""Column expressions shared by the operators.

All are built from Spark's own functions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-bit signed integer written in ASCII digits with an optional sign.
INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"


def snapshot_date(snapshot: Column | str = "snapshot") -> Column:
    """The date written as YYYY_MM_DD in the first ten characters of a snapshot name."""
    text = F.substring(F.col(snapshot) if isinstance(snapshot, str) else snapshot, 1, 10)
    return F.try_to_date(text, "yyyy_MM_dd")


def float_divide(numerator: Column, denominator: Column) -> Column:
    """Floating-point division: x/0 is +-Infinity and 0/0 is NaN, NULL stays NULL.

    Spark's ANSI mode raises on a zero divisor even for doubles, so the zero
    case is written out as ``n * Infinity``, which gives IEEE's answer.
    """
    n = numerator.cast("double")
    d = denominator.cast("double")
    return F.when(d == 0, n * F.lit(float("inf"))).otherwise(n / d)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that is NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def text_equals_any(value: str, *columns: str) -> Column:
    """A filter that keeps rows where any of the text columns equals ``value``
    exactly; a NULL column never matches.

    Written as a plain OR of equalities so the filter reaches the Parquet scan
    (in a filter, a NULL outcome drops the row like false).
    """
    cond = None
    for c in columns:
        term = F.col(c) == F.lit(value)
        cond = term if cond is None else (cond | term)
    return cond


def int32_from_text(text: Column) -> Column:
    """The integer value of strict ASCII integer text, or NULL when it is not one
    or lies outside the 32-bit signed range."""
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))
