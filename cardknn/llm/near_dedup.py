"""Near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its 5-word shingles. Its signature has 40
coordinates; each combines four independent minima, so two documents agree in
a coordinate with the fourth power of their Jaccard similarity: almost never
for texts that merely share a passage, in 12.7 of 40 on average at 0.75.

1. Texts with equal sets form a class; only its smallest document goes on.
2. Classes are posted under their coordinate values. A pair with at least
   ``MIN_COLLISIONS`` common values shares one among the first
   ``40 - MIN_COLLISIONS + 1`` coordinates, so only this prefix is posted.
   Each list links its members to its head; no pairs are listed.
3. The candidate groups that result are searched one by one: collisions are
   counted on whole signatures, pairs below the threshold or already
   connected are skipped, and the others are confirmed on their full sets.
   Groups above ``GROUP_DOCS`` documents are cut into blocks, and every two
   blocks meet in a task of their own.
4. The confirmed links give the components.

At the threshold of 0.75 a pair is missed as a candidate with probability
5e-6; above it, less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.llm.byte_words import LOWER, WHITE_SPACE_WORDS, find_words, mix, slices, window_hashes
from cardknn.llm.components import connected_components
from cardknn.llm.workspace import Workspace

SHINGLE_WORDS = 5
MIN_SIMILARITY = (75, 100)  # as a fraction, to compare whole numbers
COORDINATES = 40
MINIMA_PER_COORDINATE = 4
MIN_COLLISIONS = 2
PREFIX = COORDINATES - MIN_COLLISIONS + 1
#: Documents and shingles that one task compares with each other at most.
GROUP_DOCS = 1_000
GROUP_SHINGLES = 2_000_000
#: Rows of the filter that picks the documents to compare; some 30 MB at most.
FILTER_WORDS = 1 << 20

_FACTORS = mix(np.arange(1, COORDINATES * MINIMA_PER_COORDINATE + 1, dtype=np.uint64)) | np.uint64(1)

SETS = "doc_id long, n_shingles long, set_a long, set_b long, coordinates array<long>"


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For slices of a text column: the first row, and each text's distinct shingles."""
    for row, _, data, at in slices(column):
        words = find_words(data, at, WHITE_SPACE_WORDS, LOWER)
        shingles = window_hashes(words.hashes, SHINGLE_WORDS)
        sets = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
            else:
                sets.append(window_hashes(words.hashes[a:b], b - a) if b > a else shingles[:0])
        yield row, sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinate values for each non-empty set."""
    shingles = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    out = np.empty((len(sets), COORDINATES), dtype=np.uint64)
    for c in range(COORDINATES):
        value = np.full(len(sets), c, dtype=np.uint64)
        for factor in _FACTORS[c * MINIMA_PER_COORDINATE : (c + 1) * MINIMA_PER_COORDINATE]:
            value = mix(value ^ np.minimum.reduceat(shingles * factor, begins))
        out[:, c] = value
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for row, sets in shingle_sets(batch.column(1)):
            n = np.array([len(s) for s in sets], dtype=np.int64)
            full = [s for s in sets if len(s)]
            coordinates = signatures(full) if full else np.zeros((0, COORDINATES), dtype=np.uint64)
            offsets = np.concatenate(([0], np.cumsum(n > 0))) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(row, len(sets)).cast(pa.int64()),
                    pa.array(n),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets]).astype(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(mix(~s)) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(offsets.astype(np.int32)), pa.array(coordinates.ravel().view(np.int64))
                    ),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "coordinates"],
            )


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return MIN_SIMILARITY[1] * common >= MIN_SIMILARITY[0] * (len(a) + len(b) - common)


def confirmed_links(sets: list[np.ndarray], coordinates: np.ndarray, block: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents of a group with a similar partner.

    Only pairs from different blocks are compared, unless there is one block.
    Pairs that are connected already add nothing and are not listed.
    """
    collisions = np.zeros((len(sets), len(sets)), dtype=np.uint8)
    for c in range(COORDINATES):
        collisions += coordinates[:, c, None] == coordinates[None, :, c]
    sizes = np.array([len(s) for s in sets])
    near = collisions >= MIN_COLLISIONS
    near &= MIN_SIMILARITY[1] * np.minimum.outer(sizes, sizes) >= MIN_SIMILARITY[0] * np.maximum.outer(sizes, sizes)
    if block.min() != block.max():
        near &= block[:, None] != block[None, :]
    left, right = np.nonzero(np.triu(near, 1))
    order = np.argsort(-collisions[left, right].astype(np.int16), kind="stable")
    parent, links = list(range(len(sets))), []
    for i, j in zip(left[order].tolist(), right[order].tolist()):
        a, b = _root(parent, i), _root(parent, j)
        if a != b and _similar(sets[i], sets[j]):
            parent[max(a, b)] = min(a, b)
            links.append((i, j))
    return links


def _search(table: pa.Table) -> pa.Table:
    """Confirmed links within each candidate group of a task's rows."""
    table = table.combine_chunks()
    ids, group, block = (table[c].to_numpy() for c in ("doc_id", "candidate_group", "block"))
    sets = [s for _, part in shingle_sets(table["text"].combine_chunks()) for s in part]
    coordinates = signatures(sets)
    order = np.argsort(group, kind="stable")
    links = []
    for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        found = confirmed_links([sets[i] for i in members], coordinates[members], block[members])
        links += [(ids[members[i]], ids[members[j]]) for i, j in found]
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _tasks(groups: DataFrame) -> DataFrame:
    """Spread the members of the candidate groups over comparison tasks.

    Small groups share tasks. A large group is cut into blocks, and each of
    its documents goes to the tasks of its block with every block.
    """
    sizes = groups.groupBy("candidate_group").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("docs") / GROUP_DOCS), F.ceil(F.col("shingles") / GROUP_SHINGLES))
    total = groups.agg(F.sum("n_shingles")).first()[0] or 0
    shared = total // GROUP_SHINGLES + groups.sparkSession.sparkContext.defaultParallelism * 4
    own: Column = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("long")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        groups.join(sizes.withColumn("blocks", blocks.cast("long")), "candidate_group")
        .withColumn("block", own)
        .withColumn("other", other)
        .withColumn(
            "task",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("candidate_group"), F.lit(shared))).otherwise(
                F.xxhash64("candidate_group", F.least("block", "other"), F.greatest("block", "other"))
            ),
        )
        .select("task", "doc_id", "candidate_group", "block")
    )


def _likely(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents that may be in a candidate group; nearly all others need no shuffle.

    A Bloom filter of one hash, as a table of at most ``FILTER_WORDS`` rows with
    64 bits each. Its size does not grow with the data; beyond some ten million
    candidates it lets more documents through.
    """
    place = F.xxhash64("doc_id", F.lit("filter"))
    word, bit = F.pmod(place, F.lit(FILTER_WORDS)), F.expr("shiftleft(1L, CAST(pmod(xxhash64(doc_id), 64) AS INT))")
    known = groups.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    hit = (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return docs.join(F.broadcast(known), hit, "left_semi")


def near_duplicates(docs: DataFrame, work: Workspace) -> DataFrame:
    """Find the component of near-duplicates of every document.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored. ASCII capitals count as small letters, words are separated by
    white space. Documents of fewer than five words have their whole word
    sequence as their only shingle; empty and NULL texts have none and are
    linked with nothing. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links reach)
    and ``kept``, true for that smallest document. Rows that repeat a doc_id
    each get its component. An empty table gives no rows.
    """
    described = work.store(docs.select("doc_id", "text").mapInArrow(_describe, SETS), "sets")
    same = ["n_shingles", "set_a", "set_b"]
    with_words = described.where("n_shingles > 0")
    classes = work.store(with_words.groupBy(*same).agg(F.min("doc_id").alias("class_id")), "classes")

    first = with_words.join(classes, same).where("doc_id = class_id")
    prefix = F.explode(F.slice("coordinates", 1, PREFIX)).alias("value")
    postings = work.store(first.select("doc_id", prefix), "postings")
    heads = postings.groupBy("value").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    candidates = postings.join(heads.where("head < last"), "value").select("doc_id", "head")
    groups = connected_components(candidates, work, "candidates").toDF("doc_id", "candidate_group")
    groups = work.store(groups.join(described.select("doc_id", "n_shingles"), "doc_id").distinct(), "groups")

    texts = _likely(docs.select("doc_id", "text"), groups).join(_tasks(groups), "doc_id")
    links = texts.groupBy("task").applyInArrow(_search, "a long, b long")
    components = connected_components(work.store(links, "links"), work, "components")

    named = classes.join(components.withColumnRenamed("vertex", "class_id"), "class_id", "left")
    named = named.select(*same, F.coalesce("component", "class_id").alias("class_component"))
    component = F.coalesce("class_component", "doc_id")
    return described.join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
