"""Checks on numeric values and on numbers written as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. NaN, Infinity, hex and
# empty text do not match, nor does a number with a line break behind it.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _c(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def all_finite(cols: list[str | Column]) -> Column:
    """True when every column is non-null and finite."""
    return reduce(lambda a, b: a & b, [is_finite(c) for c in cols])


def any_null(cols: list[str | Column]) -> Column:
    """True when at least one column is NULL."""
    return reduce(lambda a, b: a | b, [_c(c).isNull() for c in cols])


def is_decimal_number(text: str | Column) -> Column:
    """True when the text is a decimal number that parses to a finite double.

    The pattern rejects words and empty text; the finiteness test rejects
    numbers too large for a double (such as ``1e999``).
    """
    t = _c(text)
    parsed = t.try_cast("double")
    return F.coalesce(t.rlike(DECIMAL_NUMBER) & is_finite(parsed), F.lit(False))


def is_whole(x: str | Column) -> Column:
    """True when a finite double has no fractional part."""
    v = _c(x)
    return is_finite(v) & (F.floor(v) == v)
