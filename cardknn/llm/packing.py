"""Packing tokenised documents into training sequences of several lengths.

Documents are cut into windows of the longest context; what remains of each
is routed to the shortest context tier that holds it. How pieces share
sequences depends only on their lengths, so the plan is made from the number
of pieces of each length (a table no longer than the longest context), tier
by tier from the longest: its pieces open a sequence each, and the gaps are
filled from shorter tiers. Every piece then finds its place in the plan by
its rank among the pieces of its length. Only ids, lengths and checksums are
shuffled, never tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardknn.llm.tokens import text_encoder
from cardknn.llm.workspace import Workspace

#: Context lengths. Shorter ones are used only where pieces fill them exactly.
TIERS = (2048, 1024, 512, 256)
END_ID = 1
#: Tokens of a training step, in sequences of the longest context.
STEP_SEQUENCES = 256
_ROWS = 500

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _cut(folder: str, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(folder), np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                texts = part.column(1).fill_null("").to_pylist()
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids = memoryview(ids + end)
                    n = len(ids) // 4
                    for start in range(0, n, longest):
                        piece = ids[4 * start : 4 * (start + longest)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return run


def _fill(left: np.ndarray, seed: int, size: int) -> tuple[dict[int, int], int]:
    """Lengths that share a sequence with ``seed``, longest first, and the gap that stays."""
    used, gap = {seed: 1}, size - seed
    while gap:
        fitting = np.flatnonzero(left[: gap + 1])
        fitting = next((n for n in fitting[::-1].tolist() if left[n] > used.get(n, 0)), 0)
        if not fitting:
            break
        used[fitting] = used.get(fitting, 0) + 1
        gap -= fitting
    return used, gap


def plan_sequences(counts: np.ndarray, tiers: tuple[int, ...] = TIERS) -> list[tuple[int, int, list[int]]]:
    """Group pieces into sequences, given the number of pieces of each length.

    Returns ``(context, how many sequences, lengths in each)``. A shorter
    context stands only where it is filled exactly; the rest goes to the
    longest one.
    """
    left, plan = counts.copy(), []

    def open_sequences(seeds: range, size: int, exact: bool) -> None:
        for seed in seeds:
            while left[seed]:
                used, gap = _fill(left, seed, size)
                if gap and exact:
                    break
                times = min(int(left[n]) // k for n, k in used.items())
                for n, k in used.items():
                    left[n] -= times * k
                plan.append((size, times, [n for n, k in used.items() for _ in range(k)]))

    for tier, below in zip(tiers, [*tiers[1:], 0]):
        open_sequences(range(tier, below, -1), tier, exact=tier != tiers[0])
    open_sequences(range(tiers[0], 0, -1), tiers[0], exact=False)
    return plan


def _places(plan: list[tuple[int, int, list[int]]]) -> dict[str, np.ndarray]:
    """For each run of ranks of a length: its sequences, offset, context and step.

    Sequences of one context are dealt to steps in turn, in plan order, so
    each step gets the same mix of full and padded sequences.
    """
    totals: dict[int, int] = {}
    for context, times, _ in plan:
        totals[context] = totals.get(context, 0) + times
    rows, taken, sequence, nth, first_step, step_of = [], {}, 0, dict.fromkeys(totals, 0), 0, {}
    for context, total in totals.items():
        steps = -(-total * context // (STEP_SEQUENCES * TIERS[0]))
        step_of[context], first_step = (first_step, steps), first_step + steps
    for context, times, lengths in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken.get(n, 0), sequence, offset, context, nth[context], *step_of[context]))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
        nth[context] += times
    rows.sort()
    names = ("length", "rank", "sequence", "offset", "context", "nth", "first_step", "steps")
    return dict(zip(names, np.array(rows, dtype=np.int64).reshape(-1, len(names)).T))


def _place(places: dict[str, np.ndarray]):
    """Give ranked pieces their places; ranks of one length follow those of the shorter ones."""
    bits = np.int64(48)
    keys = (places["length"] << bits) + places["rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << bits) + rank, side="right") - 1
            beyond = rank - places["rank"][at]
            # A length that stands k times in a sequence has k runs of ranks.
            step = places["first_step"][at] + (places["nth"][at] + beyond) % places["steps"][at]
            new = [places["sequence"][at] + beyond, places["offset"][at], places["context"][at], step]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in range(5)] + [pa.array(c) for c in new],
                [*batch.schema.names[:5], "sequence_id", "offset", "context", "step_id"],
            )

    return run


def pack(docs: DataFrame, work: Workspace, tokenizer_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most ``TIERS[0]`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids and an end id; a NULL text counts as empty, so
    it is the end id alone. Returns one row per piece: ``doc_id``, ``start``
    and ``length`` within the document, ``ids_crc32`` of its little-endian
    32-bit ids, ``doc_tokens``, then ``sequence_id`` and ``offset`` there,
    ``context`` (sequence length with padding) and ``step_id``. Rows that
    repeat a doc_id are packed as documents of their own. An empty table
    gives no rows.
    """
    pieces = work.store(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_dir, TIERS[0]), PIECES), "pieces")
    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(docs.sparkSession.sparkContext.defaultParallelism * 4))
    pieces = pieces.withColumn("part", spread)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(TIERS[0] + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("row", F.row_number().over(order)).join(
        sizes.select("length", "part", before.alias("before")), ["length", "part"]
    )
    names = [field.split()[0] for field in PIECES.split(", ")]
    rank = (F.col("before") + F.col("row") - 1).alias("rank")
    placed = f"{PIECES}, sequence_id long, offset long, context long, step_id long"
    return ranked.select(*names, rank).mapInArrow(_place(_places(plan_sequences(counts))), placed)
