"""Z-score scaling: fit per-position mean and sample standard deviation, apply.

Fitting is one aggregate by feature position with a partial step on every
task, so only one small row per position and task crosses the shuffle. The
fitted scaler is a table of one row per position (``pos, feature, n, mean,
std``), bounded by the feature count. Applying it reads those few numbers once and writes them into the
projection as literals: the transform then is a narrow, code-generated map
with no join and no shuffle, like applying any fitted model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most positions a fitted scaler may have; it is read back to the driver.
MAX_POSITIONS = 100_000


def _position_exprs(
    features: str | Sequence[str], width: int | None
) -> tuple[list[Column], list[str]]:
    """Column expressions and names for each position of the features.

    ``features`` is either a list of scalar columns or the name of an array
    column together with its ``width``.
    """
    if isinstance(features, str):
        if width is None:
            raise ValueError("width is required for an array feature column")
        exprs = [F.col(features).getItem(i).cast("double") for i in range(width)]
        names = [f"{features}[{i}]" for i in range(width)]
        return exprs, names
    cols = list(features)
    return [F.col(c).cast("double") for c in cols], cols


def fit_scaler(
    df: DataFrame,
    features: str | Sequence[str],
    width: int | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per-position ``n``, ``mean`` and sample ``std`` (NULL for one row).

    Returns one row per position: ``pos`` (1-based), ``feature`` (its name),
    ``n``, ``mean``, ``std``. The features are exploded to (pos, value) and
    aggregated by position: each task pre-aggregates to one row per
    position, so the shuffle carries ``width`` rows per task whatever the
    data size, and the generated code stays small for wide vectors.
    """
    exprs, default_names = _position_exprs(features, width)
    labels = list(names) if names is not None else default_names
    cells = df.select(F.posexplode(F.array(*exprs)).alias("_i", "_x"))
    stats = cells.groupBy("_i").agg(
        F.count("_x").alias("n"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("std"),
    )
    # Every position gets a row, also when there is no data at all.
    positions = df.sparkSession.range(len(exprs)).select(F.col("id").cast("int").alias("_i"))
    stats = positions.join(F.broadcast(stats), "_i", "left").fillna(0, subset=["n"])
    name_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_i") + 1)
    return stats.select(
        (F.col("_i") + 1).cast("int").alias("pos"),
        name_of.alias("feature"),
        F.col("n").cast("bigint").alias("n"),
        "mean",
        "std",
    )


def fit_scaler_by(df: DataFrame, by: Sequence[str], features: str = "features") -> DataFrame:
    """Per-key scalers in one aggregate: ``by``, ``pos``, ``n``, ``mean``, ``std``.

    Each key may have its own feature width (arrays of any length); a key's
    positions are those its rows have.
    """
    cells = df.select(*by, F.posexplode(features).alias("_i", "_x"))
    return cells.groupBy(*by, "_i").agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std")
    ).select(*by, (F.col("_i") + 1).cast("int").alias("pos"), F.col("n").cast("bigint").alias("n"), "mean", "std")


def scaler_params_by(stats: DataFrame, by: str) -> dict:
    """Read per-key scalers: key -> [(mean, std), ...] in position order.

    Bounded by keys x positions, checked before the read.
    """
    rows = stats.select(by, "pos", "mean", "std").limit(MAX_POSITIONS + 1).collect()
    if len(rows) > MAX_POSITIONS:
        raise ValueError(f"per-key scalers may have at most {MAX_POSITIONS} positions in all")
    out: dict = {}
    for r in sorted(rows, key=lambda r: (r[by], r["pos"])):
        out.setdefault(r[by], []).append((r["mean"], r["std"]))
    return out


def scaler_params(stats: DataFrame) -> list[tuple[float | None, float | None]]:
    """Read a fitted scaler: ``(mean, std)`` per position, in position order.

    The table has one row per feature position, so it is small by
    construction; the size is still checked before it is read.
    """
    limited = stats.select("pos", "mean", "std").orderBy("pos").limit(MAX_POSITIONS + 1)
    rows = limited.collect()
    if len(rows) > MAX_POSITIONS:
        raise ValueError(f"a scaler may have at most {MAX_POSITIONS} positions")
    for i, r in enumerate(rows):
        if r["pos"] != i + 1:
            raise ValueError(f"scaler positions must be 1..n, found {r['pos']} at {i + 1}")
    return [(r["mean"], r["std"]) for r in rows]


def scaled_exprs(
    features: str | Sequence[str],
    params: Sequence[tuple[float | None, float | None]],
) -> list[Column]:
    """``(x - mean) / std`` per position, 0.0 where std is 0 or undefined."""
    exprs, _ = _position_exprs(features, len(params))
    if len(exprs) != len(params):
        raise ValueError(
            f"scaler has {len(params)} positions but the data has {len(exprs)} features"
        )
    out = []
    for x, (mean, std) in zip(exprs, params):
        if mean is None or std is None or not std > 0.0:
            out.append(F.lit(0.0))
        else:
            out.append((x - F.lit(float(mean))) / F.lit(float(std)))
    return out


def standardize(
    df: DataFrame,
    features: str | Sequence[str],
    params: Sequence[tuple[float | None, float | None]],
    out_col: str = "features",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace the features by their scaled values, packed as an array.

    ``keep`` lists the columns to carry along (ids, labels, split).
    """
    arr = F.array(*scaled_exprs(features, params))
    return df.select(*[F.col(c) for c in keep], arr.alias(out_col))
