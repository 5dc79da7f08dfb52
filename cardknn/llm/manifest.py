"""A Merkle manifest of a document table, and proofs for its rows.

Each row is a leaf, the digest of its fields. Leaves of a language are joined
in order, eight at a time, until one digest is left; the languages' digests are
joined alike. Nodes are stored as records from a digest to the digests of its
children, so the root names the whole table.

A proof is found by descending from the root: the base-8 digits of a leaf's
position choose a child in each record, and the other children are collected.
Leaves under one node go down together, so the root is read once, not once for
each leaf. Read backwards, the collected digests lead from the leaf to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.llm.workspace import Workspace
from cardknn.operators.ranks import number_in_order

FANOUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest() -> Column:
    """Digest of a row's fields, each with its length in bytes; a NULL is a dash."""
    values = [F.col(c).cast("string") for c in FIELDS]
    fields = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*fields), 256)


@dataclass
class Forest:
    """Trees of digests, named by the column ``tree``.

    ``leaves`` has ``tree``, ``position`` and ``digest``; ``levels[i]`` the
    nodes ``i + 1`` steps above them, with their ``children`` too; ``roots``
    has one row per tree with its ``digest`` and ``height``.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    roots: DataFrame


def _grow(leaves: DataFrame, work: Workspace, name: str) -> Forest:
    """Join neighbours until each tree has a single node."""
    last = leaves.agg(F.max("position")).first()[0] or 0
    below, levels = leaves, []
    while last:
        above = below.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("position", "digest"))), lambda c: c["digest"]).alias("children")
        )
        # A tree with one node left is complete.
        above = above.where("position > 0 OR size(children) > 1")
        above = above.withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        below = work.store(above, f"{name}-{len(levels) + 1}")
        levels.append(below)
        last //= FANOUT
    tops = leaves.where("position = 0").select("tree", F.struct(F.lit(0).alias("height"), "digest").alias("top"))
    for height, nodes in enumerate(levels, 1):
        tops = tops.unionByName(nodes.where("position = 0").select("tree", F.struct(F.lit(height).alias("height"), "digest").alias("top")))
    roots = tops.groupBy("tree").agg(F.max("top").alias("top")).select("tree", "top.digest", "top.height")
    return Forest(leaves, levels, work.store(roots, f"{name}-roots"))


def _descend(forest: Forest, requests: DataFrame, above: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Add to each request (``tree``, ``position``) the ``path`` from the root to that leaf.

    ``above`` has for each tree the path that leads to its root.
    """
    starts = forest.roots.join(above, "tree")
    asked = [requests.select("tree", "position")]
    for _ in forest.levels:
        asked.append(asked[-1].select("tree", F.floor(F.col("position") / FANOUT).alias("position")).distinct())
    parent = F.floor(F.col("position") / FANOUT).alias("parent")
    digit = F.pmod("position", F.lit(FANOUT)).cast("int")
    step = F.struct(
        F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"),
    )
    longer = F.array_append("path", step)
    opened = None
    for height in range(len(forest.levels), 0, -1):
        reached = starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("position"), "digest", "path")
        if opened is not None:
            chosen = asked[height].select("tree", "position", parent).join(opened, ["tree", "parent"])
            reached = reached.unionByName(chosen.select("tree", "position", F.get("children", digit).alias("digest"), longer.alias("path")))
        records = forest.levels[height - 1].select("digest", "children")
        opened = work.store(reached.join(records, "digest").select("tree", F.col("position").alias("parent"), "children", "path"), f"{name}-{height}")
    found = requests.join(starts.where("height = 0").select("tree", "path"), "tree")
    if opened is None:
        return found
    return found.unionByName(requests.withColumn("parent", parent).join(opened, ["tree", "parent"]).select(*requests.columns, longer.alias("path")))


@dataclass
class Manifest:
    """Documents by language (``tree`` and ``doc_id`` in ``documents``) and the tree of languages."""

    documents: DataFrame
    languages: Forest
    top: Forest


def build_manifest(docs: DataFrame, work: Workspace) -> Manifest:
    """Store the manifest of ``docs``, which has the columns ``FIELDS``; others are ignored.

    Leaves are ordered by doc_id, NULL first, then by digest; languages by
    their UTF-8 bytes, NULL first. Equal rows make one leaf. An empty table
    has a manifest without a root.
    """
    # A language gets a sign in front, so that none can be confused with NULL.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = work.store(docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest")), "digests").distinct()
    documents = number_in_order(leaves, ["tree"], ["doc_id", "digest"], f"{work.root}/leaves")
    languages = _grow(documents.select("tree", "position", "digest"), work, "languages")
    subroots = number_in_order(languages.roots.select("tree", "digest"), [], ["tree"], f"{work.root}/subroots")
    top = _grow(subroots.select(F.lit("").alias("tree"), "position", "digest", F.col("tree").alias("of")), work, "top")
    return Manifest(documents, languages, top)


def verify(manifest: Manifest, delivered: DataFrame, work: Workspace) -> DataFrame:
    """Check delivered rows against the manifest.

    ``delivered`` has the columns ``FIELDS``; others are ignored. Returns one
    row for each that has a doc_id of the manifest (NULL is one, too):
    ``doc_id``, ``leaf`` (the recorded digest), ``subroot`` and ``root`` (of
    its language and of the table), ``proof`` (for each step from the leaf to
    the root, the digests ``before`` and ``after`` the node, joined),
    ``folded_root`` (what the delivered row and the proof lead to) and
    ``verified``, whether that is the root. Of different rows with one doc_id
    only the first in the manifest can be verified.
    """
    nothing = F.array().cast(_PATH).alias("path")
    to_language = _descend(manifest.top, manifest.top.leaves, manifest.top.roots.select("tree", nothing), work, "top-path")
    to_language = work.store(to_language.select(F.col("of").alias("tree"), "path"), "language-paths")

    first = manifest.documents.groupBy("doc_id").agg(F.min(F.struct("tree", "position", "digest")).alias("at"))
    first = first.select(F.col("doc_id").alias("known"), "at.*").withColumnRenamed("digest", "leaf")
    found = delivered.select("doc_id", leaf_digest().alias("found"))
    requests = work.store(found.join(first, F.col("doc_id").eqNullSafe(F.col("known"))).drop("known"), "requests")
    proven = _descend(manifest.languages, requests, to_language, work, "path").withColumn("proof", F.reverse("path"))

    folded = F.aggregate("proof", F.col("found"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
    top = manifest.top.roots.first()
    root = F.lit(top and top["digest"]).cast("string")
    subroots = manifest.languages.roots.select("tree", F.col("digest").alias("subroot"))
    return (
        proven.withColumn("folded_root", folded)
        .join(subroots, "tree")
        .select("doc_id", "leaf", "subroot", root.alias("root"), "proof", "folded_root", (F.col("folded_root") == root).alias("verified"))
    )
