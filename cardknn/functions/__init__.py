"""Column expressions shared by the operators; all built-in Spark functions."""

from cardknn.functions.hashing import split_u
from cardknn.functions.numbers import (
    DECIMAL_NUMBER,
    all_finite,
    any_null,
    is_decimal_number,
    is_finite,
    is_whole,
)
from cardknn.functions.vectors import euclidean_distance, squared_distance

__all__ = [
    "split_u",
    "DECIMAL_NUMBER",
    "all_finite",
    "any_null",
    "is_decimal_number",
    "is_finite",
    "is_whole",
    "euclidean_distance",
    "squared_distance",
]
