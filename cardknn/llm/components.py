"""Connected components of a graph too large for one machine.

The edges are rewired by alternating large-star and small-star steps (Kiveris
et al., "Connected Components in MapReduce and Beyond", 2014) until every
vertex points straight at the smallest vertex of its component. Each step is a
minimum per vertex and a join, so a vertex with very many neighbours is never
gathered in one place; the number of rounds grows with the logarithm of the
size of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardknn.llm.workspace import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to its smallest neighbour."""
    lowest = (
        edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        .groupBy(F.col("child").alias("parent"))
        .agg(F.min("parent").alias("low"))
        .withColumn("low", F.least("low", "parent"))
    )
    return edges.join(lowest, "parent").select("child", F.col("low").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each vertex, and itself, to the smallest."""
    lowest = edges.groupBy("child").agg(F.min("parent").alias("low"))
    others = (
        edges.join(lowest, "child")
        .where("parent <> low")
        .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    )
    return others.unionByName(lowest.withColumnRenamed("low", "parent"))


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Label every vertex that has an edge with the smallest vertex it can reach.

    ``edges`` has two columns of one comparable type, in either direction;
    loops, repeated edges and edges with a NULL end are ignored. Returns
    ``(vertex, component)``, the smallest vertex of a component included. No
    edges give no rows.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = work.store(
        edges.where(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(),
        f"{name}-0",
    )
    state, step = None, 0
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, step = now, step + 1
        stars = _small_star(_large_star(current)).distinct()
        current = work.store(stars, f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
    labels = current.select(F.col("child").alias("vertex"), F.col("parent").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("vertex"), "component").distinct())
