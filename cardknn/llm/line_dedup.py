"""Near-identical lines across documents; one line of each group stays.

A line is the set of its 5-character shingles, one from every character on, so
that a changed character costs five of them wherever it stands. Lines are first
reduced to distinct texts. Minima of 25 hashes over a line's shingles stand in a
square of five by five, and each straight line through it, counted modulo five, is a
band: 30 bands, no two of which share more than one minimum. Two lines that agree in 17
minima or more always share a band; at a Jaccard similarity of 0.75 they do with
probability 0.986. Four bits of each minimum make up a sketch, which tells most unrelated
lines of a band apart before their texts are compared.

Lines already known to belong together are not paired, so the work on a large group of
similar lines grows with its size, not its square. Each line is compared with
the band's head, which differs from band to band, and similar ones are
connected. Lines that then still lie apart from their head's component are
compared with a few more lines of the band, half of which are also apart. Last,
all lines of a band that are still in different components are compared with each
other, so that no two similar lines of a band stay apart.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardknn.llm.components import connected_components
from cardknn.llm.workspace import Workspace

SHINGLE = 5
#: Captures pieces of a line that begin 32 characters apart and hold all shingles between them;
#: a place in a short text is found fast.
PIECE = rf"(?s)(?=(.{{{SHINGLE},{31 + SHINGLE}}})).{{1,32}}"
#: Neighbouring shingles that share a row; a row updates each minimum once.
ABREAST = 8
#: Minima in a band, and bands side by side; a prime number.
ROWS = 5
MINIMA = ROWS * ROWS
MIN_SIMILARITY = 0.75
#: Lines at the smallest similarity differ in more minima with a probability of about 0.001.
MAX_APART = 13
#: Lines of a band that those apart from its head are compared with as well.
DELEGATES = 12
#: Lines of a band that meet all others of it in one group of rows.
SLICE = 1000

#: Minima of each band: the rows of the square, then the lines of each slope across them.
_BANDS = [range(i, i + ROWS) for i in range(0, MINIMA, ROWS)] + [
    [ROWS * row + (slope * row + start) % ROWS for row in range(ROWS)] for slope in range(ROWS) for start in range(ROWS)
]
#: Minima in each word of the sketch, four bits of each.
_WORDS = [range(i, min(i + 13, MINIMA)) for i in range(0, MINIMA, 13)]
_LOWEST_BITS = sum(1 << 4 * i for i in range(13))
_MASK = (1 << 31) - 1
_random = random.Random(12)
_FACTORS = [_random.getrandbits(31) | 1 for _ in range(MINIMA)]


def _pieces(line: Column) -> Column:
    return F.when(F.length(line) < SHINGLE, F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(PIECE), F.lit(1)))


def _places(piece: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.length(piece) - (SHINGLE - 1), F.lit(1)))


def _shingles(line: Column) -> Column:
    """Hashes of the distinct shingles of a line."""
    hashes = F.transform(
        _pieces(line), lambda piece: F.transform(_places(piece), lambda at: F.xxhash64(F.substring(piece, at, F.lit(SHINGLE))))
    )
    return F.array_distinct(F.flatten(hashes))


def _signatures(lines: DataFrame) -> DataFrame:
    """The minima of each line, ``m0`` and on.

    Lines are dealt out by their id first: their texts take less room in the
    shuffle than their minima.
    """
    pieces = lines.repartition("line_id").select("line_id", F.explode(_pieces(F.col("line"))).alias("piece"))
    last = F.greatest(F.length("piece") - (SHINGLE - 1), F.lit(1))
    places = pieces.select("line_id", "piece", last.alias("last"), F.explode(F.sequence(F.lit(1), last, F.lit(ABREAST))).alias("at"))
    texts = places.select("line_id", (F.col("last") - F.col("at")).alias("more"), F.substring("piece", F.col("at"), F.lit(SHINGLE + ABREAST - 1)).alias("text"))
    hashes = [F.xxhash64(F.substring("text", 1 + i, SHINGLE)).bitwiseAND(F.lit(_MASK)) for i in range(ABREAST)]
    # Behind the last shingle of a piece, the first one of the row counts again.
    hashes = [F.when(F.col("more") >= i, h).otherwise(hashes[0]).alias(f"h{i}") for i, h in enumerate(hashes)]
    lowest = lambda f: F.least(*[(F.col(f"h{i}") * F.lit(f)).bitwiseAND(F.lit(_MASK)) for i in range(ABREAST)])
    minima = [F.min(lowest(f)).cast("int").alias(f"m{i}") for i, f in enumerate(_FACTORS)]
    return texts.select("line_id", *hashes).groupBy("line_id").agg(*minima)


def _bands(signatures: DataFrame) -> DataFrame:
    """One row per line and band, with the band's ``value``."""
    values = F.array(*[F.xxhash64(F.lit(b), *(f"m{i}" for i in band)) for b, band in enumerate(_BANDS)])
    return signatures.select("line_id", F.explode(values).alias("value"))


def _sketches(signatures: DataFrame) -> DataFrame:
    """Four bits of each minimum, packed into the words ``s0`` and on."""
    bits = lambda i, at: F.shiftleft(F.shiftright(f"m{i}", 8).bitwiseAND(F.lit(15)).cast("long"), 4 * at)
    words = [reduce(Column.bitwiseOR, [bits(i, at) for at, i in enumerate(word)]).alias(f"s{w}") for w, word in enumerate(_WORDS)]
    return signatures.select("line_id", *words)


def _sketch(sketches: DataFrame, end: str) -> DataFrame:
    return sketches.select(F.col("line_id").alias(end), *[F.col(f"s{w}").alias(f"{end}{w}") for w in range(len(_WORDS))])


def _close() -> Column:
    """Whether the sketches of ``a`` and ``b`` differ in few minima."""
    differ = [F.col(f"a{w}").bitwiseXOR(F.col(f"b{w}")) for w in range(len(_WORDS))]
    minima = [reduce(Column.bitwiseOR, [F.shiftright(d, i) for i in range(4)]).bitwiseAND(F.lit(_LOWEST_BITS)) for d in differ]
    return reduce(Column.__add__, [F.bit_count(m) for m in minima]) <= MAX_APART


def _similar(pairs: DataFrame, lines: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those pairs of two columns of line ids whose full shingle sets are similar."""
    x, y = (F.col(c) for c in pairs.columns)
    pairs = pairs.where(x != y).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()
    pairs = pairs.join(_sketch(sketches, "a"), "a").join(_sketch(sketches, "b"), "b").where(_close()).select("a", "b")
    for end in ("a", "b"):
        pairs = pairs.join(lines.select(F.col("line_id").alias(end), F.col("line").alias(f"line_{end}")), end)
    sets = pairs.select("a", "b", _shingles(F.col("line_a")).alias("of_a"), _shingles(F.col("line_b")).alias("of_b"))
    counts = sets.select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    return counts.where(F.col("common") >= MIN_SIMILARITY * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _apart(members: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of lines that share a band but no group and have close sketches."""
    placed = members.select("line_id", "value").join(groups, "line_id", "left").withColumn("group", F.coalesce("group", "line_id"))
    sizes = placed.groupBy("value").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    slices = sizes.where("low < high").select("value", F.ceil(F.col("n") / SLICE).cast("int").alias("slices"))
    open_bands = placed.join(slices, "value").join(sketches, "line_id")
    side = lambda end, part: open_bands.select(
        "value", part.alias("slice"), F.col("line_id").alias(end), F.col("group").alias(f"group_{end}"),
        *[F.col(f"s{w}").alias(f"{end}{w}") for w in range(len(_WORDS))],
    )
    one = side("a", F.pmod(F.xxhash64("line_id"), F.col("slices")).cast("int"))
    every = side("b", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return one.join(every, ["value", "slice"]).where(F.col("group_a") < F.col("group_b")).where(_close()).select("a", "b")


def _similar_lines(lines: DataFrame, work: Workspace) -> DataFrame:
    """Components of similar lines: ``line_id`` and ``group_id``, for lines that have a partner."""
    signatures = work.store(_signatures(lines), "signatures")
    bands = _bands(signatures)
    turned = F.col("line_id").bitwiseXOR(F.col("value"))
    # Few values repeat, so their rows are smaller than partial aggregates of them.
    heads = bands.repartition("value").groupBy("value").agg(F.min(turned).alias("head"), F.max(turned).alias("last"))
    heads = heads.where("head < last").select("value", F.col("head").bitwiseXOR(F.col("value")).alias("head"))
    heads = work.store(heads, "heads")
    members = work.store(bands.join(heads, "value").select("line_id", "head", "value"), "members")
    sketches = work.store(_sketches(signatures), "sketches")
    for name in ("heads", "signatures"):
        work.drop(name)
    links = work.store(_similar(members.select("line_id", "head"), lines, sketches), "head_links")

    of = connected_components(links, work, "head_groups").toDF("line_id", "group")
    placed = members.join(of, "line_id", "left").withColumn("group", F.coalesce("group", "line_id"))
    of_head = placed.where("line_id = head").select("value", F.col("group").alias("head_group"))
    placed = placed.join(of_head, "value").select("value", "line_id", (F.col("group") != F.col("head_group")).alias("apart"))
    placed = work.store(placed, "placed")
    # Turned by other values, the ids of a band have other minima.
    turns = [(F.xxhash64("value", F.lit(i)), F.lit(i % 2 == 0) | F.col("apart")) for i in range(DELEGATES)]
    delegates = [F.min(F.when(counts, F.col("line_id").bitwiseXOR(turn))).bitwiseXOR(turn) for turn, counts in turns]
    delegates = placed.groupBy("value").agg(F.array(*delegates).alias("delegates"), F.bool_or("apart").alias("open")).where("open")
    met = placed.where("apart").join(delegates, "value").select("line_id", F.explode("delegates").alias("delegate"))
    links = work.store(links.unionByName(_similar(met, lines, sketches)), "links")
    work.drop("placed")
    groups = connected_components(links, work, "groups").toDF("line_id", "group")
    rest = work.store(_similar(_apart(members, groups, sketches), lines, sketches), "rest_links")
    for name in ("members", "sketches"):
        work.drop(name)
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(rest), work, "all_groups")
    return groups.toDF("line_id", "group_id")


def remove_similar_lines(docs: DataFrame, work: Workspace) -> DataFrame:
    """Keep one line of each group of equal or similar lines.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The line
    that stays is the first one in the document with the smallest doc_id.
    Blank lines always stay, as do the lines of rows without a doc_id. Of
    different rows with one doc_id, one counts as the first; rows that are
    equal in both columns count as one document and stay alike.
    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed``,
    ``kept_text``, the lines that stay in their order, and ``version``, the
    ``xxhash64`` of the text that came in, which tells rows with one doc_id apart.
    A NULL text has no lines and stays NULL. An empty table gives no rows.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    exploded = split.where("doc_id IS NOT NULL").select("doc_id", "version", F.posexplode("lines").alias("line_no", "line"))
    exploded = exploded.where(F.col("line").rlike(r"\S"))
    key = [F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b")]
    places = work.store(exploded.select("doc_id", "version", "line_no", *key), "places")
    distinct = exploded.groupBy("line").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    lines = work.store(distinct.select(F.monotonically_increasing_id().alias("line_id"), "line", *key, "first_doc", "n"), "lines")

    named = lines.drop("line").join(_similar_lines(lines.select("line_id", "line"), work), "line_id", "left")
    named = named.withColumn("group_id", F.coalesce("group_id", "line_id"))
    groups = named.groupBy("group_id").agg(F.min("first_doc").alias("stays_in"), F.sum("n").alias("copies")).where("copies > 1")
    repeated = work.store(named.join(groups, "group_id").select("key_a", "key_b", "group_id", "stays_in"), "repeated")
    work.drop("lines")

    found = work.store(places.join(repeated, ["key_a", "key_b"]).drop("key_a", "key_b"), "repeated_places")
    place = F.struct("version", "line_no")
    stays = found.where("doc_id = stays_in").groupBy("group_id").agg(F.min(place).alias("stays_at"))
    removed = found.join(stays, "group_id").where((F.col("doc_id") != F.col("stays_in")) | (place != F.col("stays_at")))
    removed = removed.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("removed"))
    kept = F.filter("lines", lambda _, at: ~F.array_contains("removed", at))
    return split.join(removed, ["doc_id", "version"], "left").select(
        "doc_id",
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.when(F.col("removed").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        "version",
    )
