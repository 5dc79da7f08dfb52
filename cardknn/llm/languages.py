"""The languages of a document, as a mixture found by expectation-maximisation.

Learning counts letter trigrams per language over all given documents. A new
document is a mixture: each of its words comes from one language, with a
likelihood from its trigrams, and EM estimates the proportions. Languages are
added one by one, each time the one that raises the likelihood most, as long as
the gain exceeds a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardknn.llm.byte_words import LOWER, find_words, slices

#: Trigrams are hashed into this many cells; a language is one row of them.
CELLS = 1 << 16
ROUNDS = 12
UNKNOWN = "und"

_BYTES = np.arange(256)
#: ASCII letters and all bytes of other characters.
LETTERS = (_BYTES >= 128) | ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_FOLD = np.where(LETTERS, LOWER, ord(" ")).astype(np.uint32)


def trigrams(data: np.ndarray) -> np.ndarray:
    """For each byte, the cell of the trigram around it; no letters count as spaces."""
    folded = np.concatenate(([ord(" ")], _FOLD[data], [ord(" ")])).astype(np.uint32)
    code = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(0x9E3779B1)
    return (code >> np.uint32(16)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of a task's documents by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for row, _, data, at in slices(batch.column(1)):
            cells = trigrams(data)
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                of = counts.setdefault(languages[row + i], np.zeros(CELLS, dtype=np.int64))
                of += np.bincount(cells[a:b][LETTERS[data[a:b]]], minlength=CELLS)
    for language, of in counts.items():
        cells = np.flatnonzero(of)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(cells), pa.string()), pa.array(cells), pa.array(of[cells])],
            ["lang", "cell", "n"],
        )


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Names of the languages in ``docs`` (``lang``, ``text``) and log-likelihoods by cell.

    What reaches the driver is one number per language and trigram cell.
    Rows with a NULL in either column are left out.
    """
    rows = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names, of = np.unique(np.array(table["lang"].to_pylist(), dtype=str), return_inverse=True)
    totals = np.full((CELLS, len(names)), 0.5)
    totals[table["cell"].to_numpy(), of] += table["n"].to_numpy()
    return names.tolist(), np.log(totals / totals.sum(axis=0)).astype(np.float32)


def _fit(likelihood: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions by EM, and log-likelihoods, of documents with ``n`` words each; every column has a part."""
    first = np.cumsum(n) - n
    share = np.full((len(n), likelihood.shape[1]), 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        joint = np.repeat(share, n, axis=0) * likelihood + 1e-300
        share = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), first) / n[:, None]
    words = (np.repeat(share, n, axis=0) * likelihood).sum(axis=1)
    return share, np.add.reduceat(np.log(words + 1e-300), first)


def mixtures(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language proportions of documents, zero for languages outside the chosen set.

    ``likelihood`` has a row for each word, scaled so that its best language
    has 1; the words of document ``i`` start at ``first[i]``. Every document
    has a word. A set grows by the language that helps most until none is
    worth its penalty; each document is decided by itself.
    """
    n = np.diff(np.append(first, len(likelihood)))
    penalty = np.log(n + 1)
    alone = np.add.reduceat(np.log(likelihood + 1e-300), first)
    chosen, best = alone.argmax(axis=1)[:, None], alone.max(axis=1)
    share = np.zeros(alone.shape)
    np.put_along_axis(share, chosen, 1.0, axis=1)
    # Words have a likelihood of 1 at most, so no set gains more than what is missing.
    open_ = np.flatnonzero(-best > penalty)
    while len(open_) and chosen.shape[1] < likelihood.shape[1]:
        gain, added = penalty.copy(), np.full(len(n), -1)
        shares = np.zeros((len(n), chosen.shape[1] + 1))
        for k in range(likelihood.shape[1]):
            docs = open_[(chosen[open_] != k).all(axis=1)]
            if len(docs):
                columns = np.column_stack((chosen[docs], np.full(len(docs), k)))
                words = np.repeat(first[docs] - np.cumsum(n[docs]) + n[docs], n[docs]) + np.arange(n[docs].sum())
                part, fit = _fit(likelihood[words[:, None], np.repeat(columns, n[docs], axis=0)], n[docs])
                better = fit - best[docs] > gain[docs]
                docs = docs[better]
                gain[docs], added[docs], shares[docs] = fit[better] - best[docs], k, part[better]
        open_ = open_[added[open_] >= 0]
        chosen = np.column_stack((chosen, added))
        share[open_] = 0
        share[open_[:, None], chosen[open_]] = shares[open_]
        best[open_] += gain[open_]
        open_ = open_[-best[open_] > penalty[open_]]
    return share


def _predict(names: list[str], model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            for row, end, data, at in slices(texts):
                words = find_words(data, at, LETTERS)
                share = np.zeros((end - row, len(names)))
                # Bytes beyond ASCII may be signs; only such texts need a closer look.
                plain = np.add.reduceat(np.append(LETTERS[data] & (data < 128), False), at[:-1]) * (np.diff(at) > 0)
                known = words.counts > 0
                for i in np.flatnonzero(known & (plain == 0)):
                    known[i] = any(c.isalpha() for c in texts[row + int(i)].as_py())
                if known.any() and names:
                    letters = LETTERS[data]
                    lengths = words.ends - words.starts
                    by_word = np.add.reduceat(model[trigrams(data)[letters]], np.cumsum(lengths) - lengths)
                    by_word = np.exp(by_word - by_word.max(axis=1, keepdims=True)).astype(np.float64)
                    full = words.counts > 0
                    share[full] = mixtures(by_word, words.first[:-1][full])
                    share[~known] = 0
                top = share.argmax(axis=1) if names else np.zeros(end - row, dtype=int)
                score = share.max(axis=1, initial=0)
                found = [names[k] if s > 0 else UNKNOWN for k, s in zip(top.tolist(), score.tolist())]
                several = [[names[k] for k in np.argsort(-s) if s[k] > 0] for s in share]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row).cast(pa.int64()),
                        batch.column(1).slice(row, end - row),
                        pa.array(found, pa.string()),
                        pa.array(np.minimum(score, 1.0)),
                        pa.array(several, pa.list_(pa.string())),
                    ],
                    ["doc_id", "held_out", "lang_pred", "score", "languages"],
                )

    return run


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Languages of every document in ``docs`` (``doc_id``, ``held_out``, ``text``).

    Returns ``doc_id``, ``held_out`` as given, ``lang_pred`` (the language
    with the largest share), ``score`` (that share) and ``languages`` (the
    chosen set, largest share first). Texts without a letter and NULL give
    ``und``, 0 and an empty set.
    """
    schema = "doc_id long, held_out boolean, lang_pred string, score double, languages array<string>"
    return docs.select("doc_id", "held_out", "text").mapInArrow(_predict(*model), schema)
