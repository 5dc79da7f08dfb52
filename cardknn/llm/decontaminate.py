"""Benchmark passages in documents, by a prefix-filtered set join.

An item leaks where 10 of its words in a row (all of them, if it has fewer)
occur in a document. Each such window is a set of 3-word shingles that cover
it. A document that holds the window holds all of them, so it suffices to
look up the window's rarest shingle:

1. One pass over the documents keeps the places of all benchmark shingles.
2. Shingles are ordered by how often they occur there; the rarest one of each
   window is its prefix.
3. Places of a prefix give possible window starts. Those that would reach
   over either end of the document are dropped.
4. A start is confirmed when every other shingle of the window lies in its
   place. Shingles are compared as text, so this is exact.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.llm.workspace import Workspace

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Tables derived from the benchmark are broadcast up to this size, else joined by a shuffle.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64_000_000
#: Id of the mark that stands behind the last word of every document.
END = -1

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z as small letters."""
    small = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(small, F.lit("")), _SEPARATORS), "")


def _broadcast_if_small(df: DataFrame, text: str | None = None) -> DataFrame:
    size = F.sum(F.octet_length(text)) if text else F.lit(0)
    rows, length = df.agg(F.count("*"), size).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and (length or 0) <= BROADCAST_BYTES else df


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of every item: ``item_id``, its text ``window`` and ``length`` in words."""
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")
    return items.select("item_id", "words", "length", starts).select(
        "item_id", F.concat_ws(" ", F.slice("words", F.col("start"), F.col("length"))).alias("window"), "length"
    )


def window_shingles(windows: DataFrame) -> DataFrame:
    """The shingles that cover each window: ``window``, ``length``, ``width``, ``offset``, ``shingle``."""
    width = F.least("length", F.lit(SHINGLE_WORDS))
    last = F.col("length") - F.col("width")
    offsets = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.col("width")), F.array(last)))
    return (
        windows.select("window", "length").distinct().withColumn("width", width)
        .withColumn("offset", F.explode(offsets))
        .withColumn("shingle", F.concat_ws(" ", F.slice(F.split("window", " "), F.col("offset") + 1, F.col("width"))))
    )


def _places(docs: DataFrame, known: DataFrame, width: int) -> DataFrame:
    """Where known shingles of ``width`` words start in each document."""

    def shingle(word: Column, at: Column) -> Column:
        following = [F.get("words", at + k) for k in range(1, width)]
        return F.when(at <= F.size("words") - width, F.concat_ws(" ", word, *following))

    split = docs.select("doc_id", words("text").alias("words"))
    shingles = F.concat(F.transform("words", shingle), F.array(F.lit("")))
    placed = split.select("doc_id", F.size("words").alias("n_words"), F.posexplode(shingles).alias("place", "shingle"))
    return placed.join(known, "shingle").select("doc_id", "n_words", "place", "shingle_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame, work: Workspace) -> DataFrame:
    """Count the words of each document that lie in benchmark passages.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored, and a NULL text has no words.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside passages), ``n_items`` (items with a passage), ``items_sha256``
    (of their ids, sorted as text and joined by commas) and ``contaminated``.
    Rows that repeat a doc_id, or have none, are searched as one document and
    each get its hits. Without items nothing is hit.
    """
    items = work.store(item_windows(benchmark), "item_windows")
    parts = window_shingles(items)
    known = parts.select("shingle").distinct().withColumn("shingle_id", F.monotonically_increasing_id())
    end = docs.sparkSession.createDataFrame([("", END)], "shingle string, shingle_id long")
    known = work.store(known.unionByName(end), "shingles")
    parts = work.store(parts.join(known, "shingle").drop("shingle"), "parts")
    widths = [r.width for r in parts.select("width").distinct().collect()] or [SHINGLE_WORDS]

    lookup = _broadcast_if_small(known, "shingle")
    places = _places(docs, lookup, widths[0])
    for width in widths[1:]:
        places = places.unionByName(_places(docs, lookup, width).where(F.col("shingle_id") != END))
    places = work.store(places, "places")
    found = places.where(F.col("shingle_id") != END)

    counts = found.groupBy("shingle_id").agg(F.count("*").alias("occurrences"))
    rarest = F.min(F.struct("occurrences", "offset", "shingle_id"))
    prefixes = (
        parts.join(counts, "shingle_id", "left").fillna(0, "occurrences")
        .groupBy("window", "length").agg(rarest.alias("rarest"), F.count("*").alias("n_parts"))
        .where("rarest.occurrences > 0").select("window", "length", "n_parts", "rarest.offset", "rarest.shingle_id")
    )
    prefixes = _broadcast_if_small(work.store(prefixes, "prefixes"), "window")
    starts = (
        found.join(prefixes, "shingle_id")
        .withColumn("start", F.col("place") - F.col("offset"))
        .where("start >= 0 AND start + length <= n_words")
        .select("doc_id", "window", "length", "n_parts", "start")
    )
    expected = starts.join(_broadcast_if_small(parts.drop("length", "width"), "window"), "window").withColumn(
        "place", F.col("start") + F.col("offset")
    )
    there = found.select(F.col("doc_id").alias("d"), F.col("place").alias("p"), F.col("shingle_id").alias("s")).distinct()
    in_place = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("place") == F.col("p")) & (F.col("shingle_id") == F.col("s"))
    hits = expected.join(there, in_place).groupBy("doc_id", "window", "length", "n_parts", "start")
    hits = work.store(hits.agg(F.count("*").alias("n_found")).where("n_found = n_parts"), "hits")

    inside = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place")
    hit_words = hits.select("doc_id", inside).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    ids = F.array_sort(F.collect_list(F.col("item_id").cast("string")))
    leaked = hits.select("doc_id", "window").distinct().join(items.select("item_id", "window"), "window")
    leaked = leaked.select("doc_id", "item_id").distinct().groupBy("doc_id").agg(ids.alias("items"))
    leaks = hit_words.join(leaked, hit_words.doc_id.eqNullSafe(leaked.doc_id)).select(
        hit_words.doc_id.alias("hit_doc"), "n_hit", "items"
    )
    documents = places.where(F.col("shingle_id") == END).select("doc_id", F.col("n_words").cast("long"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    leaked_items = F.coalesce("items", F.array().cast("array<string>"))
    return documents.join(leaks, F.col("doc_id").eqNullSafe(F.col("hit_doc")), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(leaked_items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", leaked_items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
