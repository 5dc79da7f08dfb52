"""Exact k-nearest-neighbour search as a tiled, shuffle-based Spark join.

Spark has no kNN join, and the obvious plan - pair every query row with every
base row, then rank - materialises m x n rows. Here no pair ever leaves
a task:

1. The grid. Query rows are hashed into T tiles and base rows into B
   blocks; T and B come from the row counts so that each (tile, block) group
   holds at most ``query_tile_rows`` query and ``base_block_rows`` base
   rows, and there are enough groups to keep every core busy. Each query row
   is copied once per block and each base row once per tile, which
   ships ``m*B + n*T`` rows; T/B follows m/n and groups are as large as a
   task's memory allows to keep that small.
2. The kernel. One ``groupBy(group).applyInPandas`` call per group screens
   candidates with single-precision matrix products, ranks them by
   the exact distance (sum of squared differences, added position by
   position) and emits only the k best base rows per query row,
   ordered by (distance, base id).
3. The merge. When B > 1, a window over each query row's B*k candidates
   keeps the overall k best. Spark runs a partial group limit before the
   merge shuffle; when there are many more tiles than tasks, the kernel
   shuffle places all blocks of a tile in one task, so that partial limit
   already cuts each query row to k rows and the merge moves m*k rows
   rather than m*B*k.

Copies of a row would grow with the size of the search. When they no longer
fit a few times the rows themselves, the query rows are searched in rounds: each
round stores its neighbours, and Spark deletes its shuffle files before the next.
A round has about one group for each core, since every further group ships more rows.

Groups are equal-sized by construction (ids are hashed), so a hot merchant
or card cannot make one task huge, and each gets a task of its own while there are
few. The shuffle uses an explicit partition
count, which adaptive execution leaves alone: the stage is compute-bound
even when its bytes are few, and must not be merged into one task.

Optional features:

* ``partition_by`` - search only within equal values of these columns (each
  key gets its own grid). The number of keys is checked before their grid
  is broadcast.
* ``exclude_col`` - skip base rows whose value equals the query row's
  (leave-one-out on the id, cross-validation on the fold).
* ``carry`` - query columns copied to every output row, which spares a join
  back to the query table.

The work is O(m*n*d) distance terms, as for any exact search; at scales where
that is too much, ``cardknn.operators.approx`` narrows the candidates first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardknn.session import job_dir, parallelism
from cardknn.sources.storage import write_table

# Most query rows per tile and base rows per block. They bound the memory of a
# group; each row is copied once per block or tile, so larger ones ship less.
QUERY_TILE_ROWS = 200_000
BASE_BLOCK_ROWS = 200_000
# Query and base rows screened at once, whose products fit the cache, query rows of one
# matrix product, and base rows that share a minimum.
SCREEN_QUERIES = 512
SCREEN_BASES = 512
SCREEN_PRODUCT = 64
SCREEN_STRIP = 32
# Fewest query x base pairs worth a group of their own.
MIN_GROUP_CELLS = 4_000_000
# Most rows that the shuffles of a search hold at once: this many, or this multiple of
# the rows searched. A candidate of the merge takes about an eighth of a row.
SHIPPED_ROWS = 2_500_000
SHIPPED_COPIES = 1.5
CANDIDATES_A_ROW = 8
# Most partition keys whose grid sizes are broadcast to the join.
MAX_PARTITION_KEYS = 100_000

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _grid(m: int, n: int, target_groups: int, q_rows: int, r_rows: int) -> tuple[int, int]:
    """Tiles T and blocks B for m query and n base rows.

    At least enough groups to respect the per-group row limits; beyond that
    up to ``target_groups``, but only as many as the distance work warrants
    (``MIN_GROUP_CELLS`` pairs per group), so tiny searches stay in one task.
    More groups than that come in multiples of ``target_groups``, so that no core
    is left with one more than the others.
    """
    if m == 0 or n == 0:
        return 1, 1
    t_min = math.ceil(m / q_rows)
    b_min = math.ceil(n / r_rows)
    by_work = max(1, math.ceil(m * n / MIN_GROUP_CELLS))
    groups = max(min(target_groups, by_work), t_min * b_min)
    if groups > target_groups:
        groups = math.ceil(groups / target_groups) * target_groups
    t = max(t_min, round(math.sqrt(groups * m / n)))
    t = min(t, m)
    b = max(b_min, math.ceil(groups / t))
    b = min(b, n)
    return int(t), int(b)


def _rounds(sizes: Sequence[tuple[int, int]], k: int, target_groups: int, q_rows: int, r_rows: int) -> int:
    """Parts in which to search the query rows, so that few copies of rows exist at once.

    ``sizes`` has the query and base rows of each key, or of the one search without keys.
    """
    most, rounds = max(SHIPPED_ROWS, SHIPPED_COPIES * sum(m + n for m, n in sizes)), 1
    largest = max(m for m, _ in sizes)
    while rounds < largest:
        shipped = 0.0
        for m, n in sizes:
            part = math.ceil(m / rounds)
            t, b = _grid(part, n, target_groups, q_rows, r_rows)
            shipped += part * b * (1 + (k / CANDIDATES_A_ROW if b > 1 else 0)) + n * t
        if shipped <= most:
            break
        rounds += math.ceil(rounds / 8)
    return rounds


def _kernel(k: int, width: int, carry: list[tuple[str, T.DataType]], has_exclude: bool, out_names):
    """The per-group search: screen in single precision, then rank exact distances.

    Screening takes |r|^2 - 2 q.r, the squared distance less |q|^2, from
    matrix products that fit the processor's cache. Rounding can raise such a value
    by no more than a margin that is part of the product or of the cut-off, so no base
    row at or below a query row's k-th smallest distance so far is missed. Base
    rows are passed in spans that double in length; after each, the few rows found
    are ranked by the exact sum of squared differences (added position by
    position), ties to the lower base id, and the cut-offs fall. The answer is
    the one a full exact search gives.

    The returned function refers only to NumPy, pandas and values captured
    here, so executors need nothing but those to run it.
    """
    fcols = [f"_f{i}" for i in range(width)]
    integral = [(name, isinstance(dtype, _INTEGRAL)) for name, dtype in carry]
    tile, block, wide, strip = SCREEN_QUERIES, SCREEN_BASES, SCREEN_PRODUCT, SCREEN_STRIP
    first_span = block * math.ceil(max(1, 4 * k) / block)

    def exact(qf, rf, rows, cols):
        """Distances of pairs, each added position by position."""
        parts = [np.zeros(0)]
        for s in range(0, len(rows), 1 << 17):
            diff = qf[rows[s : s + (1 << 17)]] - rf[cols[s : s + (1 << 17)]]
            diff *= diff
            diff[np.isnan(diff)] = 0.0
            parts.append(np.sqrt(np.cumsum(diff, axis=1)[:, -1]))
        return np.concatenate(parts)

    def best(rows, cols, dist):
        """The k nearest of each row, by row and rank; base rows stand in the order of their ids."""
        order = np.lexsort((cols, dist, rows))
        rows, cols, dist = rows[order], cols[order], dist[order]
        starts = np.searchsorted(rows, rows)
        rank = np.arange(len(rows)) - starts + 1
        keep = rank <= k
        return rows[keep], cols[keep], dist[keep], rank[keep]

    def search(qf, rf, qx, rx):
        """(query row, base row, distance, rank) of the k nearest base rows of each query row."""
        n = len(rf)
        # A power of two brings all values into the range of single precision.
        largest = max(np.nanmax(np.abs(qf), initial=0.0), np.abs(rf).max())
        scale = 2.0 ** -min(1000, max(-1000, math.frexp(largest)[1]))
        present = ~np.isnan(qf)
        gaps = not present.all()
        terms = 2 * width if gaps else width + 1
        margin = (terms + 8) * 2.0**-23
        left = np.zeros((math.ceil(n / strip) * strip, terms), dtype=np.float32)
        for s in range(0, n, 1 << 15):
            r = rf[s : s + (1 << 15)] * scale
            squares = r * r * (1 - 2 * margin)
            left[s : s + len(r), :width] = -2.0 * r
            left[s : s + len(r), width:] = squares if gaps else squares.sum(axis=1, keepdims=True)
        products = np.empty(block * math.ceil(tile / wide) * wide, dtype=np.float32)
        out = []
        for s in range(0, len(qf), tile):
            e = min(s + tile, len(qf))
            known = np.where(present[s:e], qf[s:e], 0.0) * scale
            right = np.concatenate([known, present[s:e] if gaps else np.ones((e - s, 1))], axis=1)
            right = np.ascontiguousarray(right.T, dtype=np.float32)
            # One matrix for each product; query rows that fill up the last one have no hits.
            sides = np.zeros((math.ceil((e - s) / wide), terms, wide), dtype=np.float32)
            for i, side in enumerate(sides):
                part = right[:, i * wide : (i + 1) * wide]
                side[:, : part.shape[1]] = part
            norm = np.einsum("ij,ij->i", known, known)
            reach = np.full(e - s, np.inf)
            found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
            at, span = 0, first_span
            while at < n:
                # Without k rows so far, the smallest values of a short span give the cut-off.
                seeding = not np.isfinite(reach).all()
                end = min(n, at + (first_span if seeding else span))
                hits = []
                if seeding:
                    values = left[at:end] @ right
                    if qx is not None:
                        values[rx[at:end, None] == qx[None, s:e]] = np.inf
                    kth = np.full(e - s, np.inf)
                    if end - at >= k:
                        r_norm = np.einsum("ij,ij->i", rf[at:end] * scale, rf[at:end] * scale).max()
                        kth = np.partition(values, k - 1, axis=0)[k - 1] + 8 * margin * (norm + r_norm) + 1e-30
                    cut = np.minimum(kth, (reach * scale) ** 2 * (1 + 1e-9) - norm + 2 * margin * norm + 1e-30)
                    cols, rows = np.nonzero(values <= cut[None, :])
                    hits.append((rows, cols + at))
                else:
                    cut = (reach * scale) ** 2 * (1 + 1e-9) - norm + 2 * margin * norm + 1e-30
                    cuts = np.full((len(sides), wide), -np.inf, dtype=np.float32)
                    cuts.reshape(-1)[: e - s] = np.nextafter(cut.astype(np.float32), np.float32(np.inf))
                    for c in range(at, end, block):
                        part = left[c : c + block]
                        values = products[: len(sides) * len(part) * wide].reshape(len(sides), len(part), wide)
                        np.matmul(part, sides, out=values)
                        # Rows that lie len(part) / strip apart share a minimum, so that it runs over long vectors.
                        values = values.reshape(len(sides), strip, -1, wide)
                        near = np.nonzero(values.min(axis=1) <= cuts[:, None])
                        if len(near[0]):
                            side, strips, col = near
                            pair, row = np.nonzero(values[side, :, strips, col] <= cuts[side, col][:, None])
                            hits.append(((side * wide + col)[pair], c + row * (len(part) // strip) + strips[pair]))
                    span *= 2
                if hits:
                    rows, cols = (np.concatenate(x) for x in zip(*hits))
                    allowed = cols < end
                    if qx is not None:
                        allowed[allowed] = rx[cols[allowed]] != qx[s + rows[allowed]]
                    rows, cols = rows[allowed], cols[allowed]
                    dist = exact(qf[s:e], rf, rows, cols)
                    found = best(*(np.concatenate(x) for x in zip(found[:3], (rows, cols, dist))))
                    full = found[3] == k
                    reach[found[0][full]] = found[2][full]
                at = end
            out.append((found[0] + s, *found[1:]))
        return tuple(np.concatenate(x) for x in zip(*out))

    def empty() -> pd.DataFrame:
        return pd.DataFrame({c: pd.Series([], dtype="object") for c in out_names})

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["_side"].to_numpy()
        at_q, at_r = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        ids = pdf["_id"].to_numpy(dtype=np.int64)
        # Ties on distance go to the lower id, so base rows stand in that order.
        at_r = at_r[np.argsort(ids[at_r], kind="stable")]
        qf, rf = np.empty((len(at_q), width)), np.empty((len(at_r), width))
        for i, name in enumerate(fcols):
            values = pdf[name].to_numpy(dtype=np.float64)
            qf[:, i], rf[:, i] = values[at_q], values[at_r]
        # Rows with infinite values, and base rows with missing ones, are near to nothing.
        usable_q, usable_r = ~np.isinf(qf).any(axis=1), np.isfinite(rf).all(axis=1)
        if not usable_q.all():
            at_q, qf = at_q[usable_q], qf[usable_q]
        if not usable_r.all():
            at_r, rf = at_r[usable_r], rf[usable_r]
        if len(at_q) == 0 or len(at_r) == 0:
            return empty()
        x = pdf["_x"].to_numpy() if has_exclude else None
        qpos, cpos, dist, rank = search(qf, rf, *((x[at_q], x[at_r]) if has_exclude else (None, None)))
        if len(qpos) == 0:
            return empty()
        qpos, cpos = at_q[qpos], at_r[cpos]
        data = {}
        for name, is_int in integral:
            values = pdf[name].iloc[qpos].reset_index(drop=True)
            if is_int:
                values = values.astype("Int64")
            data[name] = values
        data["_qid"] = ids[qpos]
        data["_rank"] = rank.astype(np.int32)
        data["_nid"] = ids[cpos]
        data["_nlabel"] = pd.array(pdf["_label"].to_numpy()[cpos]).astype("Int64")
        data["_dist"] = dist
        return pd.DataFrame(data)[list(out_names)]

    return run


def knn_join(
    query: DataFrame,
    base: DataFrame,
    k: int,
    width: int,
    id_col: str = "id",
    base_id_col: str | None = None,
    label_col: str = "label",
    features_col: str = "features",
    carry: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    exclude_col: str | None = None,
    query_tile_rows: int = QUERY_TILE_ROWS,
    base_block_rows: int = BASE_BLOCK_ROWS,
    require_base: bool = False,
) -> DataFrame:
    """The k nearest base rows of every query row.

    ``query`` has ``id_col`` and ``features_col`` (an array of ``width``
    doubles); ``base`` has ``base_id_col`` (default ``id_col``),
    ``label_col`` and ``features_col``. Returns one row per kept pair:
    ``partition_by``, ``id_col``, ``carry``, ``rank`` (1..k),
    ``neighbor_id``, ``neighbor_label``, ``distance``. Neighbours are ordered
    by (Euclidean distance, base id); a query row with fewer than k
    eligible base rows gets them all. A NaN in a query row's features is a
    missing value, which leaves that position out of its distances. With
    ``require_base``, query rows without any base row to search are an error
    rather than an empty answer.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    spark = query.sparkSession
    base_id_col = base_id_col or id_col
    part = list(partition_by)
    carry_all = [c for c in [*part, *carry] if c != id_col]
    cores = parallelism(spark)
    target_groups = 4 * cores
    # A vector of another width is an error, not a silently shorter distance.
    checked = F.when(F.size(features_col) == width, F.col(features_col)).otherwise(
        F.raise_error(F.concat(F.lit(f"kNN features must have {width} values, got "), F.size(features_col).cast("string")))
    )
    fcols = [checked.getItem(i).cast("double").alias(f"_f{i}") for i in range(width)]

    q = query.select(
        *[F.col(c) for c in carry_all],
        F.col(id_col).cast("long").alias("_id"),
        *([F.col(exclude_col).alias("_x")] if exclude_col else []),
        *fcols,
    )
    r = base.select(
        *[F.col(c) for c in part],
        F.col(base_id_col).cast("long").alias("_id"),
        F.col(label_col).cast("int").alias("_label"),
        *([F.col(exclude_col).alias("_x")] if exclude_col else []),
        *fcols,
    )

    if not part:
        m, n = _counts(q, r)
        if require_base and m > 0 and n == 0:
            raise ValueError("kNN needs at least one base row to classify the query rows")
        rounds = _rounds([(m, n)], k, target_groups, query_tile_rows, base_block_rows)
        if rounds > 1:
            target_groups = cores
            rounds = _rounds([(m, n)], k, target_groups, query_tile_rows, base_block_rows)
        t, b = _grid(math.ceil(m / rounds), n, target_groups, query_tile_rows, base_block_rows)
        q = q.withColumn("_t", F.lit(t)).withColumn("_b", F.lit(b)).withColumn("_o", F.lit(0))
        r = r.withColumn("_t", F.lit(t)).withColumn("_b", F.lit(b)).withColumn("_o", F.lit(0))
        groups, max_b, tiles = t * b, b, t
    else:
        grid = _partition_grid(q, r, part, k, target_groups, query_tile_rows, base_block_rows)
        if grid is None:
            return _empty_result(query, id_col, carry_all, part)
        grid_df, groups, max_b, tiles, rounds = grid
        q = q.join(F.broadcast(grid_df), part)
        r = r.join(F.broadcast(grid_df), part)

    shuffle_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Groups are dealt out to tasks in turn, so that none gets two before each has one.
    n_parts = int(min(groups, max(target_groups, shuffle_parts)))
    # Tile-major: all blocks of a tile share a task, so the partial group
    # limit of the merge cuts each query row to k rows before the shuffle.
    by_tile = tiles >= 2 * n_parts and max_b > 1
    carry_types = [(c, query.schema[c].dataType) for c in carry_all]

    def search(q: DataFrame) -> DataFrame:
        found = _search(q, r, k, width, carry_types, exclude_col is not None, n_parts, by_tile)
        if max_b > 1:
            w = Window.partitionBy(*part, "_qid").orderBy("_dist", "_nid")
            found = (
                found.withColumn("_r", F.row_number().over(w))
                .where(F.col("_r") <= k)
                .withColumn("_rank", F.col("_r").cast("int"))
                .drop("_r")
            )
        return found.select(
            *[F.col(c) for c in part],
            F.col("_qid").alias(id_col),
            *[F.col(c) for c in carry_all if c not in part],
            F.col("_rank").alias("rank"),
            F.col("_nid").alias("neighbor_id"),
            F.col("_nlabel").alias("neighbor_label"),
            F.col("_dist").alias("distance"),
        )

    if rounds == 1:
        return search(q)
    turn = F.pmod(F.xxhash64(F.col("_id"), F.lit("round")), F.lit(rounds))
    out = job_dir(spark, "neighbors")
    for i in range(rounds):
        write_table(search(q.where(turn == i)), f"{out}/{i}")
    return spark.read.schema(search(q).schema).parquet(*[f"{out}/{i}" for i in range(rounds)])


def _search(q, r, k, width, carry_types, has_exclude, n_parts, by_tile) -> DataFrame:
    """The k best base rows of every query row in each group of the grid."""
    q_tile = F.pmod(F.xxhash64(F.col("_id"), F.lit("tile")), F.col("_t").cast("long"))
    r_block = F.pmod(F.xxhash64(F.col("_id"), F.lit("block")), F.col("_b").cast("long"))
    q = q.select(
        "*",
        F.lit(0).cast("byte").alias("_side"),
        F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_bb"),
    ).withColumn("_p", F.col("_o") + q_tile * F.col("_b")).withColumn("_g", F.col("_p") + F.col("_bb"))
    r = r.select(
        "*",
        F.lit(1).cast("byte").alias("_side"),
        F.explode(F.sequence(F.lit(0), F.col("_t") - 1)).alias("_tt"),
    ).withColumn("_p", F.col("_o") + F.col("_tt") * F.col("_b")).withColumn("_g", F.col("_p") + r_block)
    q = q.drop("_t", "_b", "_o", "_bb")
    r = r.drop("_t", "_b", "_o", "_tt")
    both = q.unionByName(r, allowMissingColumns=True)

    out_schema = T.StructType(
        [
            *[T.StructField(c, dt) for c, dt in carry_types],
            T.StructField("_qid", T.LongType()),
            T.StructField("_rank", T.IntegerType()),
            T.StructField("_nid", T.LongType()),
            T.StructField("_nlabel", T.IntegerType()),
            T.StructField("_dist", T.DoubleType()),
        ]
    )
    kernel = _kernel(k, width, carry_types, has_exclude, out_schema.fieldNames())
    if by_tile:
        return both.repartition(n_parts, "_p").groupBy("_p", "_g").applyInPandas(kernel, out_schema)
    task = F.pmod("_g", F.lit(n_parts)).cast("int")
    return both.withColumn("_task", task).repartitionById(n_parts, "_task").groupBy("_task", "_g").applyInPandas(kernel, out_schema)


def _counts(q: DataFrame, r: DataFrame) -> tuple[int, int]:
    """Row counts of both sides in one job."""
    sides = q.select(F.lit(0).alias("_s")).unionByName(r.select(F.lit(1).alias("_s")))
    got = {row["_s"]: row["c"] for row in sides.groupBy("_s").agg(F.count(F.lit(1)).alias("c")).collect()}
    return int(got.get(0, 0)), int(got.get(1, 0))


def _partition_grid(q, r, part, k, target_groups, q_rows, r_rows):
    """Per-key grid sizes and group offsets, as a small broadcastable table."""
    spark = q.sparkSession
    qc = q.groupBy(*part).agg(F.count(F.lit(1)).alias("_m"))
    rc = r.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    both = qc.join(rc, part, "inner").limit(MAX_PARTITION_KEYS + 1).collect()
    if len(both) > MAX_PARTITION_KEYS:
        raise ValueError(
            f"kNN within partitions supports at most {MAX_PARTITION_KEYS} keys"
        )
    if not both:
        return None
    per_key, sizes = max(1, target_groups // len(both)), [(row["_m"], row["_n"]) for row in both]
    rounds = _rounds(sizes, k, per_key, q_rows, r_rows)
    rows, offset, max_b, tiles = [], 0, 1, 0
    for row in both:
        t, b = _grid(math.ceil(row["_m"] / rounds), row["_n"], per_key, q_rows, r_rows)
        rows.append((*[row[c] for c in part], t, b, offset))
        offset += t * b
        max_b = max(max_b, b)
        tiles += t
    key_fields = [q.schema[c] for c in part]
    schema = T.StructType(
        [
            *[T.StructField(f.name, f.dataType) for f in key_fields],
            T.StructField("_t", T.IntegerType()),
            T.StructField("_b", T.IntegerType()),
            T.StructField("_o", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema), offset, max_b, tiles, rounds


def _empty_result(query, id_col, carry_all, part):
    return query.limit(0).select(
        *[F.col(c) for c in part],
        F.col(id_col).cast("long").alias(id_col),
        *[F.col(c) for c in carry_all if c not in part],
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("long").alias("neighbor_id"),
        F.lit(None).cast("int").alias("neighbor_label"),
        F.lit(None).cast("double").alias("distance"),
    )


def top_k(neighbors: DataFrame, k: int, by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Keep the k best candidates per ``by`` key, re-ranked 1..k.

    Used to merge candidates found in several places (probed cells of an
    approximate search, several partitions). Ties go to the lower
    neighbor_id, so the result does not depend on where candidates came
    from.
    """
    w = Window.partitionBy(*by).orderBy("distance", "neighbor_id")
    return (
        neighbors.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .withColumn("rank", F.col("_r").cast("int"))
        .drop("_r")
    )


def neighbor_votes(neighbors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Votes per (keys, neighbor_label): one unweighted vote per neighbour."""
    return neighbors.groupBy(*keys, "neighbor_label").agg(F.count(F.lit(1)).alias("votes"))


# A vote packed into one BIGINT: votes in the high 32 bits, and the label
# mirrored into the low 32 bits (INT_MAX - label, in 0 .. 2^32 - 1), so the
# largest packed value has the most votes and, among those, the lowest label.
# A plain max over longs keeps the vote a hash aggregate.
_LOW32 = (1 << 32) - 1
_INT_MAX = (1 << 31) - 1


def _packed_vote(votes: Column, label: Column) -> Column:
    return F.shiftleft(votes.cast("long"), 32) + (F.lit(_INT_MAX) - label.cast("long"))


def _unpacked_label(packed: str) -> Column:
    return (F.lit(_INT_MAX) - F.col(packed).bitwiseAND(F.lit(_LOW32))).cast("int")


def majority_vote(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The label with the most votes per key; the lowest label wins a tie."""
    best = F.max(_packed_vote(F.col("votes"), F.col("neighbor_label")))
    return votes.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, _unpacked_label("_best").alias("prediction")
    )


def predict(neighbors: DataFrame, keys: Sequence[str], k: int | None = None) -> DataFrame:
    """Majority label of the neighbours ranked at most k (all when k is None)."""
    chosen = neighbors if k is None else neighbors.where(F.col("rank") <= k)
    return majority_vote(neighbor_votes(chosen, keys), keys)


def predict_for_each_k(neighbors: DataFrame, keys: Sequence[str], ks: Sequence[int]) -> DataFrame:
    """Predictions for several k from one neighbour table.

    Each neighbour of rank r votes for every candidate k >= r, so one search
    with the largest k serves all candidates. Adds column ``k``.
    """
    ks = sorted(set(int(x) for x in ks))
    ks_arr = F.array(*[F.lit(x) for x in ks])
    # Neighbours meet before they are multiplied, so that each is shuffled once.
    exploded = neighbors.select(*keys, "neighbor_label", "rank").repartition(*keys).select(
        *keys,
        "neighbor_label",
        F.explode(F.filter(ks_arr, lambda x: x >= F.col("rank"))).alias("k"),
    )
    return predict(exploded, [*keys, "k"])


def vote_summary(neighbors: DataFrame, id_col: str, positive: int = 1) -> DataFrame:
    """Per query row: ``fraud_votes`` (neighbours of the positive class) and
    ``prediction`` (the majority label, ties to the lowest)."""
    votes = neighbor_votes(neighbors, [id_col])
    summary = votes.groupBy(id_col).agg(
        F.sum(F.when(F.col("neighbor_label") == positive, F.col("votes")).otherwise(0)).cast("int").alias("fraud_votes"),
        F.max(_packed_vote(F.col("votes"), F.col("neighbor_label"))).alias("_best"),
    )
    return summary.select(id_col, "fraud_votes", _unpacked_label("_best").alias("prediction"))


def weighted_vote(neighbors: DataFrame, keys: Sequence[str], positive: int = 1) -> DataFrame:
    """Votes weighted by inverse distance: ``keys``, ``prediction``, ``positive_share``.

    Neighbours at distance 0 outvote all others and count equally. The label
    with the larger total weight wins, the lower one if equal;
    ``positive_share`` is the part of the weight that ``positive`` holds.
    """
    per_label = neighbors.groupBy(*keys, "neighbor_label").agg(
        F.count_if(F.col("distance") == 0).cast("double").alias("same"),
        F.sum(F.when(F.col("distance") > 0, 1 / F.col("distance")).otherwise(0.0)).alias("near"),
    )
    totals = per_label.groupBy(*keys).agg(
        F.max("same").alias("same"), F.collect_list(F.struct("neighbor_label", "same", "near")).alias("labels")
    )
    weight = lambda x: F.when(F.col("same") > 0, x["same"]).otherwise(x["near"])
    weights = F.transform("labels", lambda x: F.struct(weight(x).alias("weight"), (-x["neighbor_label"]).alias("mirrored")))
    totals = totals.select(*keys, weights.alias("weights"))
    add = lambda total, x: total + x["weight"]
    held = F.filter("weights", lambda x: x["mirrored"] == -positive)
    return totals.select(
        *keys,
        (-F.array_max("weights")["mirrored"]).alias("prediction"),
        (F.aggregate(held, F.lit(0.0), add) / F.aggregate("weights", F.lit(0.0), add)).alias("positive_share"),
    )
