"""A quality score for documents from random-indexing word vectors.

Every token has a fixed sparse random vector. The vector of a word is the sum
of those of its neighbours over the whole corpus, so words used alike have
vectors alike. A document pools the vectors of its tokens, and a two-layer
network turns the pool into a probability, calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardknn.llm.byte_words import hash_runs, mix, slices
from cardknn.llm.workspace import Workspace

#: Tokens are hashed into this many words.
WORDS = 1 << 14
DIMENSIONS = 32
NEIGHBOURS = (-2, -1, 1, 2)
#: Places other than zero in the random vector of a word.
MARKS = 4
#: About this many labelled documents at most train the network.
TRAINING_ROWS = 20_000
HIDDEN = 32
EPOCHS = 60
ACCEPT = 0.3

_SPACE, _LETTER, _SIGN = range(3)
_KINDS = np.full(256, _SIGN, dtype=np.uint8)
_KINDS[:33] = _SPACE
_KINDS[128:] = _LETTER
for _first, _last in ("09", "AZ", "az"):
    _KINDS[ord(_first) : ord(_last) + 1] = _LETTER
_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
#: The word that stands for all words in capitals.
_ALL_CAPITALS = 0


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the marks of every word's random vector."""
    bits = mix(np.arange(WORDS * MARKS, dtype=np.uint64)).reshape(WORDS, MARKS)
    return (bits % np.uint64(DIMENSIONS)).astype(np.int64), np.where(bits >> np.uint64(63), 1.0, -1.0)


def tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all tokens, and the first token of each text.

    Tokens are runs of letters and digits, and runs of other signs.
    """
    kinds = _KINDS[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[at] = True
    starts = np.flatnonzero(edge)
    lengths, starts = np.diff(starts), starts[:-1]
    full = kinds[starts] != _SPACE if len(starts) else np.zeros(0, dtype=bool)
    starts, lengths = starts[full], lengths[full]
    word = (hash_runs(data[kinds != _SPACE], lengths) % np.uint64(WORDS - 1)).astype(np.int64) + 1
    capitals = np.concatenate(([0], np.cumsum(_CAPITAL[data])))
    word[(capitals[starts + lengths] - capitals[starts] == lengths) & (lengths > 1)] = _ALL_CAPITALS
    return word, np.searchsorted(starts, at)


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' random vectors, for each word of a task."""
    places, signs = _random_vectors()
    sums = np.zeros(WORDS * DIMENSIONS)
    seen = np.zeros(WORDS, dtype=np.int64)
    for batch in batches:
        for _, _, data, at in slices(batch.column(0)):
            word, first = tokens(data, at)
            text = np.repeat(np.arange(len(at) - 1), np.diff(first))
            seen += np.bincount(word, minlength=WORDS)
            for shift in (s for s in NEIGHBOURS if s > 0):
                together = text[shift:] == text[:-shift]
                left, right = word[:-shift][together], word[shift:][together]
                for a, b in ((left, right), (right, left)):
                    for m in range(MARKS):
                        sums += np.bincount(a * DIMENSIONS + places[b, m], signs[b, m], minlength=len(sums))
    used = np.flatnonzero(seen)
    columns = [pa.array(used), pa.array(seen[used]), *(pa.array(c) for c in sums.reshape(WORDS, -1)[used].T)]
    yield pa.RecordBatch.from_arrays(columns, ["word", "n", *(f"d{k}" for k in range(DIMENSIONS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all words, from every text of ``docs``; unseen words have zeros.

    The driver gets one row per word, at most ``WORDS``.
    """
    dims = [f"d{k}" for k in range(DIMENSIONS)]
    schema = "word long, n long, " + ", ".join(f"{d} double" for d in dims)
    sums = docs.select("text").mapInArrow(_add_contexts, schema).groupBy("word")
    table = sums.agg(F.sum("n").alias("n"), *(F.sum(d).alias(d) for d in dims)).toArrow()
    vectors = np.zeros((WORDS, DIMENSIONS))
    vectors[table["word"].to_numpy()] = np.stack([table[d].to_numpy() for d in dims], axis=1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(vectors: np.ndarray):
    """Means of the word vectors and their squares, and how much the tokens repeat."""
    places, signs = _random_vectors()
    marks = np.zeros((WORDS, DIMENSIONS), dtype=np.float32)
    np.add.at(marks, (np.arange(WORDS)[:, None], places), signs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, at in slices(batch.column(1)):
                word, first = tokens(data, at)
                n = np.diff(first)
                pools = np.zeros((end - row, 2 * DIMENSIONS + 1), dtype=np.float32)
                if len(word):
                    full, begins = n > 0, first[:-1][n > 0]
                    own, count = vectors[word], n[n > 0][:, None]
                    pools[full, :DIMENSIONS] = np.add.reduceat(own, begins) / count
                    pools[full, DIMENSIONS:-1] = np.add.reduceat(own * own, begins) / count
                    pools[full, -1] = np.linalg.norm(np.add.reduceat(marks[word], begins) / count, axis=1)
                ids = batch.column(0).slice(row, end - row).cast(pa.int64())
                values = pa.FixedSizeListArray.from_arrays(pa.array(pools.ravel()), pools.shape[1])
                yield pa.RecordBatch.from_arrays([ids, values.cast(pa.list_(pa.float32()))], ["doc_id", "pool"])

    return run


class Network:
    """Two layers in NumPy; ``temperature`` makes its probabilities fit unseen rows."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN)]
        self.layers += [rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        order = rng.permutation(len(x))
        held, rest = order[: len(x) // 5], order[len(x) // 5 :]
        self._fit(x[rest], y[rest], rng)
        if len(held):
            logits = self.logits(x[held])
            choices = np.geomspace(0.25, 8, 41)
            losses = [np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.layers[0] + self.layers[1], 0)

    def _fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Adam with a little weight decay on small batches."""
        x = (x - self.mean) / self.scale
        first, second = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                hidden = self._hidden(x[rows])
                error = 1 / (1 + np.exp(-np.clip(hidden @ self.layers[2] + self.layers[3], -30, 30))) - y[rows]
                error /= max(1, len(rows))
                back = np.outer(error, self.layers[2]) * (hidden > 0)
                slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                step += 1
                for w, g, m, v in zip(self.layers, slopes, first, second):
                    g = g + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._hidden((x - self.mean) / self.scale) @ self.layers[2] + self.layers[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _score(network: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pools = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = network.score(pools) if network and batch.num_rows else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, work: Workspace) -> DataFrame:
    """Score every document, after learning from the labelled ones.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad) and must hold only rows to learn from. Other
    columns are ignored, NULL labels left out. The word vectors come from all
    texts; the network is fitted on at most about ``TRAINING_ROWS`` labelled
    documents, drawn by a hash of the doc_id. Returns ``doc_id``, ``score``
    (0 to 1) and ``predicted`` (1 from a score of ``ACCEPT`` on). Empty and
    NULL texts are scored too. Without any labels every document gets 1.
    """
    pools = docs.select("doc_id", "text").mapInArrow(_pool(word_vectors(docs)), "doc_id long, pool array<float>")
    pools = work.store(pools, "pools")
    known = labels.select("doc_id", F.col("quality").cast("double")).where("quality IS NOT NULL").distinct()
    share = TRAINING_ROWS / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = pools.join(drawn, "doc_id").orderBy("doc_id").select("pool", "quality").toArrow()
    network = None
    if rows.num_rows:
        x = rows["pool"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        network = Network(x.astype(np.float64), rows["quality"].to_numpy())
    scored = pools.mapInArrow(_score(network), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
