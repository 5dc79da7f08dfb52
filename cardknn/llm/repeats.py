"""Long passages that repeat across documents, found with phrase automata.

A window is 50 consecutive words. A word goes when a window around it also
starts in a document with a smaller doc_id.

1. Documents with equal words form a class; only its smallest one goes on.
2. Each window names the 10-word phrase with the smallest hash in it, so equal
   windows name the same phrase. Phrases named by two documents recur.
3. Documents with recurring phrases are dealt into shards of a few megabytes.
   Each shard compiles its phrases into an Aho-Corasick automaton and streams
   its documents through it, which locates every occurrence.
4. Only windows around an occurrence can repeat. The smallest document of each
   is found by an aggregate, and the later copies are removed.

Words, phrases and windows are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardknn.llm.byte_words import WHITE_SPACE_WORDS, find_words, slices, window_hashes
from cardknn.llm.workspace import Workspace

WINDOW_WORDS = 50
PHRASE_WORDS = 10

_TEXTS = "doc_id long, n_words long, text_a long, text_b long, phrases array<long>, sha256 string"
_NOTHING = hashlib.sha256(b"").hexdigest()


def sliding_minimum(x: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        x, reach = np.minimum(x[:-step], x[step:]), reach + step
    return x


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, at in slices(batch.column(1)):
            words = find_words(data, at, WHITE_SPACE_WORDS)
            phrase = window_hashes(words.hashes, PHRASE_WORDS)
            whole, named, digests = [], [], []
            text = data.tobytes()
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                joined = b" ".join(text[at[i] : at[i + 1]].split())
                digest = hashlib.sha256(joined)
                whole.append(np.frombuffer(digest.digest()[:16], dtype=np.int64))
                digests.append(digest.hexdigest())
                if b - a >= WINDOW_WORDS:
                    least = sliding_minimum(phrase[a : b - PHRASE_WORDS + 1], WINDOW_WORDS - PHRASE_WORDS + 1)
                    named.append(np.unique(least[np.concatenate(([True], least[1:] != least[:-1]))]))
                else:
                    named.append(phrase[:0])
            whole = np.array(whole).reshape(-1, 2)
            offsets = np.concatenate(([0], np.cumsum([len(n) for n in named]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end - row).cast(pa.int64()),
                    pa.array(words.counts),
                    pa.array(whole[:, 0]),
                    pa.array(whole[:, 1]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(named).view(np.int64))),
                    pa.array(digests),
                ],
                ["doc_id", "n_words", "text_a", "text_b", "phrases", "sha256"],
            )


def occurrences(words: np.ndarray, first: np.ndarray, is_pattern: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Where the marked phrases occur in each text of a shard.

    ``words`` are the word codes of all texts, text ``i`` from ``first[i]``
    on; ``is_pattern`` marks where a phrase to look for starts. Yields the
    texts with occurrences and the word numbers at which these start.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for start in np.flatnonzero(is_pattern).tolist():
        automaton.add_word(tuple(words[start : start + PHRASE_WORDS].tolist()))
    if not len(automaton):
        return
    automaton.make_automaton()
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        found = [last - length + 1 for last, length in automaton.iter(tuple(words[a:b].tolist()))]
        if found:
            yield i, np.array(found)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows around an occurrence of a recurring phrase."""
    for batch in batches:
        ids, phrases = batch.column(0).to_numpy(), batch.column(2)
        for row, end, data, at in slices(batch.column(1)):
            words = find_words(data, at, WHITE_SPACE_WORDS)
            known = np.unique(phrases.slice(row, end - row).flatten().to_numpy().view(np.uint64))
            inside = np.zeros(len(words.hashes), dtype=bool)
            phrase = window_hashes(words.hashes, PHRASE_WORDS)
            inside[: len(phrase)] = np.isin(phrase, known)
            _, first_place = np.unique(phrase[inside[: len(phrase)]], return_index=True)
            patterns = np.zeros_like(inside)
            patterns[np.flatnonzero(inside)[first_place]] = True
            codes = np.unique(words.hashes, return_inverse=True)[1]
            window = window_hashes(words.hashes, WINDOW_WORDS)
            for i, found in occurrences(codes, words.first, patterns):
                n = int(words.counts[i]) - WINDOW_WORDS + 1
                change = np.zeros(n + WINDOW_WORDS, dtype=np.int64)
                np.add.at(change, np.maximum(found + PHRASE_WORDS - WINDOW_WORDS, 0), 1)
                np.add.at(change, np.minimum(found, n - 1) + 1, -1)
                starts = np.flatnonzero(np.cumsum(change[:n]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window[words.first[i] + starts].view(np.int64)),
                        pa.array(np.full(len(starts), ids[row + i])),
                        pa.array(starts.astype(np.int32)),
                    ],
                    ["window", "doc_id", "start"],
                )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words of the repeated windows."""
    for batch in batches:
        texts, starts, removed, kept = batch.column(1), batch.column(2), [], []
        for i in range(batch.num_rows):
            words = np.array(texts[i].as_py().encode().split(), dtype=object)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            at = starts[i].values.to_numpy()
            np.add.at(change, at, 1)
            np.add.at(change, at + WINDOW_WORDS, -1)
            stays = np.cumsum(change[:-1]) == 0
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words[stays]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame, work: Workspace) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words are separated by white space; a NULL text has none. Returns one row
    per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of
    the words that stay, joined by single spaces) and ``kept_text``, these
    words where some were removed, else NULL. Documents without a doc_id stay
    whole. An empty table gives no rows.
    """
    described = work.store(docs.select("doc_id", "text").mapInArrow(_describe, _TEXTS), "described")
    same = ["text_a", "text_b"]
    long = described.where(F.col("n_words") >= WINDOW_WORDS)
    classes = work.store(long.groupBy(*same).agg(F.min("doc_id").alias("class_id")), "classes")

    first = long.join(classes, same).where("doc_id = class_id")
    named = work.store(first.select("doc_id", F.explode("phrases").alias("phrase")), "phrases")
    recurring = named.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    marked = named.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases"))
    texts = docs.select("doc_id", "text")
    shards = texts.join(marked, "doc_id").select("doc_id", "text", "phrases")
    windows = work.store(shards.mapInArrow(_locate, "window long, doc_id long, start int"), "windows")

    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    repeated = windows.join(earliest, "window").where("a < doc_id").groupBy("doc_id")
    repeated = repeated.agg(F.collect_list("start").alias("starts"))
    cut = texts.join(repeated, "doc_id").select("doc_id", "text", "starts")
    cut = work.store(cut.mapInArrow(_remove, "doc_id long, n_removed long, kept_text string"), "cut")

    copy = F.col("class_id") < F.col("doc_id")
    return (
        described.drop("phrases").join(classes, same, "left").join(cut, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copy, F.lit(_NOTHING)).otherwise(F.coalesce(F.sha2("kept_text", 256), "sha256")).alias("kept_sha256"),
            F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
        )
    )
