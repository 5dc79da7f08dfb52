"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
a text's 4-word shingles. The bits are cut into ``BLOCKS`` blocks. Fingerprints
that differ in at most ``MAX_BITS`` bits agree in all but that many blocks, so
they meet under one choice of the others. There, their distance is verified.

Fingerprints under one choice are compared with each other, up to ``BUCKET`` of
them. Those of fuller buckets are linked without comparing any two: two
fingerprints are at most four bits apart exactly if some value is at most two
bits from both, so each is posted under all values around it. Thus the work on
one large group of near-duplicates does not grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.llm.components import connected_components
from cardknn.llm.workspace import Workspace

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
#: With 7 blocks, three stay: 27 bits, which few of a hundred million unrelated texts share.
BLOCKS = 7
BUCKET = 2_000
#: Shingles whose bits are counted at once, 64 bytes each.
COUNTED = 100_000


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text, as an unsigned number; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII capitals and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == ord(" "))
    size = min(SHINGLE_WORDS, len(words))
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)][size - 1 :]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), COUNTED):
        spans = zip(starts[at : at + COUNTED], ends[at : at + COUNTED])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def _choices() -> Column:
    """A value for each choice of blocks that stay, from the bits in them."""
    cuts = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - MAX_BITS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])


def bucket_links(keys: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all close fingerprints of each bucket; equal keys stand together.

    A pair that earlier links connect is not listed.
    """
    group, links = np.arange(len(keys)), []
    left = np.arange(len(keys) - 1)
    step = 1
    while len(left := left[left + step < len(keys)]) and len(left := left[keys[left] == keys[left + step]]):
        right = left + step
        apart = group[left] != group[right]
        close = apart & (np.bitwise_count(prints[left] ^ prints[right]) <= MAX_BITS)
        for i, j in zip(left[close].tolist(), right[close].tolist()):
            a, b = i, j
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, j))
        while not np.array_equal(group, onward := group[group]):
            group = onward
        step += 1
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a partition that is sorted by key."""
    rest = [np.zeros(0, dtype=np.int64)] * 3
    for batch in chain(batches, [None]):
        table = rest if batch is None else [np.concatenate((a, b.to_numpy())) for a, b in zip(rest, batch.columns)]
        keys, ids, prints = table
        # The last bucket of a batch may go on in the next one.
        whole = int(np.searchsorted(keys, keys[-1])) if batch is not None and len(keys) else len(keys)
        rest = [c[whole:] for c in table]
        links = np.array(bucket_links(keys[:whole], prints[:whole].view(np.uint64)), dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])


def _full_bucket_links(prints: DataFrame) -> DataFrame:
    """Links between all close fingerprints of ``prints`` (``id`` and ``print``), over values near both."""
    flips = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i, j in combinations(range(64), MAX_BITS // 2))]
    flips = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    near = prints.select("id", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("value"))
    # At most as many fingerprints lie around a value as values around a fingerprint.
    groups = near.groupBy("value").agg(F.collect_set("id").alias("ids")).where("size(ids) > 1")
    return groups.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).where("a <> b").distinct()


def similar_fingerprints(docs: DataFrame, work: Workspace, bucket: int = BUCKET) -> DataFrame:
    """Fingerprint every document and connect those a few bits apart.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored. ASCII capitals count as small letters, words are separated by
    white space. Texts of fewer than four words have their whole word sequence
    as their only shingle; empty and NULL texts have fingerprint zero, which is
    compared like any other. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id that links reach. Rows that repeat a doc_id are each placed by their
    own text; rows without a doc_id link nothing and take the component of
    their fingerprint, if any. An empty table gives no rows.
    """
    described = work.store(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, print long"), "described")
    prints = work.store(described.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("id")), "prints")
    postings = prints.select("id", "print", F.explode(_choices()).alias("key"))
    sizes = work.store(postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "sizes")

    met = postings.join(sizes.where(F.col("size") <= bucket), "key").select("key", "id", "print")
    links = met.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "a long, b long")
    full = postings.join(sizes.where(F.col("size") > bucket), "key").select("id", "print").distinct()
    links = work.store(links.unionByName(_full_bucket_links(full)), "links")

    components = connected_components(links, work, "components").toDF("id", "component")
    named = prints.join(components, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return described.join(named, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
