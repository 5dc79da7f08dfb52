"""Distances between fixed-width feature arrays as plain column arithmetic.

The sum of squares is unrolled over the positions so that it stays inside
whole-stage code generation (array lambdas would not). It is added up left to
right, position by position, which is also the order of the distributed kNN
kernel, so both rank equal pairs identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: str | Column, b: str | Column, width: int) -> Column:
    """Sum over ``width`` positions of the squared difference of two arrays."""
    a_c, b_c = _c(a), _c(b)
    total = None
    for i in range(width):
        diff = a_c.getItem(i) - b_c.getItem(i)
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def euclidean_distance(a: str | Column, b: str | Column, width: int) -> Column:
    """Unweighted L2 distance between two arrays of ``width`` doubles."""
    return F.sqrt(squared_distance(a, b, width))
