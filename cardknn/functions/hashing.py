"""The repeatable split draw.

``u(seed, id)`` is the first 8 hex digits of ``md5('<seed>:<id>')`` read as an
unsigned 32-bit integer and divided by 2^32, so it lies in [0, 1). It depends
only on the seed and the row's id, never on partitioning, row order or the
other rows, and DuckDB computes the same value, which makes every split
checkable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_u(seed: int | Column, id_col: str | Column) -> Column:
    """Uniform draw in [0, 1) from md5 of ``'<seed>:<id>'``."""
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed))
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(seed_c.cast("string"), F.lit(":"), id_c.cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
