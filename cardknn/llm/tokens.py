"""Byte-level BPE token ids of many texts.

Natural text repeats its words, and byte-level BPE never joins anything over
the space before a word. So texts are cut at their spaces, each distinct
piece is encoded once, and its ids are copied wherever it stands again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Pieces remembered at once by a worker, about 100 MB.
MAX_PIECES = 800_000

_SPACE_RUN = re.compile(r" \s")


class TextEncoder:
    """Encoder for the vocabulary file in ``folder``; ids are little-endian 32-bit.

    ``<|endoftext|>`` written out in a text gets the id of that special token.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = np.zeros(len(ranks) + 1, dtype=np.int64)
        self._bytes[list(ranks.values())] = [len(word) for word in ranks]
        self._pieces: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, each with a space before it, in one go."""
        if len(self._pieces) + len(pieces) > MAX_PIECES:
            self._pieces.clear()
        pieces = [p for p in pieces if p not in self._pieces and p]
        self._pieces[""] = self._ids(" ")
        if not pieces:
            return
        ids = np.array(self._bpe.encode_ordinary(" " + " ".join(pieces)), dtype="<u4")
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        cuts = (4 * np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 4).tolist()
        data = ids.tobytes()
        self._pieces.update(zip(pieces, map(data.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, four bytes an id."""
        # A space followed by more white space can join what is before it.
        plain = [END_OF_TEXT not in t and not _SPACE_RUN.search(t) for t in texts]
        split = [t.split(" ") if ok else [t] for t, ok in zip(texts, plain)]
        self._learn(set(chain.from_iterable(s[1:] for s in split)))
        for first, *rest in split:
            yield self._ids(first) + b"".join(map(self._pieces.__getitem__, rest))


@lru_cache(maxsize=1)
def text_encoder(folder: str) -> TextEncoder:
    """The encoder of this process; made once."""
    return TextEncoder(folder)
