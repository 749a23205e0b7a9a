"""Hashes of words."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

MOST_KEPT = 100_000
AROUND = "\"'.,:;?!#$%&*_|()[]{}<>«»“”¡¿…-"


def lower_word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words of a text, in lower case."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class BareWordHashes(dict):
    """64-bit hashes of words, whatever their case and the punctuation around them.

    Words asked for one by one are kept for reuse within a task.
    """

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.lower().strip(AROUND) or word)
        return value

    def of_text(self, text: str) -> np.ndarray:
        """The hashes of all words of a text. None is kept: hashing again is faster than looking up."""
        words = text.lower().split()
        bare = list(map(str.strip, words, repeat(AROUND)))
        if "" in bare:
            bare = [inner or word for inner, word in zip(bare, words, strict=True)]
        return np.fromiter(map(xxhash.xxh3_64_intdigest, bare), np.uint64, len(bare))
