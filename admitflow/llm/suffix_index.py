"""Search for words with one changed letter in an FM-index of a vocabulary.

The index holds the ranks of all suffixes of the vocabulary, its words in order and
divided by delimiters. A pattern is read from its end: the suffixes that start with what
was read are an interval of ranks, and one more letter to the left narrows it. An index
of the reversed words reads patterns from their start in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DELIMITER = 0
MOST_TRIED = 1_000_000


class Letters:
    """Words as one array of code points, divided by delimiters."""

    def __init__(self, words: list[str]) -> None:
        joined = "\0" + "".join(w + "\0" for w in words)
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.ends = np.cumsum(self.lengths + 1)

    def from_end(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The letter at each place counted from the word's end; after the last, a delimiter."""
        return self.codes[self.ends[words] - 1 - places]


class SuffixIndex:
    """The FM-index of one or more distinct words in code-point order, none of them empty."""

    def __init__(self, words: list[str]) -> None:
        letters = Letters(words)
        self.alphabet, codes = np.unique(letters.codes, return_inverse=True)
        self.words, self.size = len(words), len(codes)
        # Words are in order, so a delimiter ranks as the word that follows it; the last ranks first.
        ranks = codes + self.words
        ranks[np.concatenate(([0], letters.ends[:-1]))] = np.arange(1, self.words + 1)
        ranks[-1] = 0
        known = 1
        while known <= letters.lengths.max(initial=0):
            after = np.zeros(self.size, dtype=np.int64)
            after[:-known] = ranks[known:]
            pairs = ranks * (self.size + len(self.alphabet)) + after
            ranks = np.unique(pairs, return_inverse=True)[1]
            known *= 2
        # By letter, the ranks of the suffixes that it precedes.
        self.preceded = np.sort(codes[:-1] * self.size + ranks[1:])

    def letter_numbers(self, codes: np.ndarray) -> np.ndarray:
        """Positions of code points in the alphabet; -1 for those that no word has."""
        places = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[places] == codes, places, -1)

    def narrowed(self, numbers: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of suffixes that have one more letter to the left.

        For the delimiter these are the positions of whole words in the vocabulary.
        """
        base = numbers * self.size
        first = np.searchsorted(self.preceded, base + low)
        last = np.searchsorted(self.preceded, base + high)
        unknown = numbers < 0
        letter = np.where(numbers > 0, 1, 0)
        return np.where(unknown, 0, first + letter), np.where(unknown, 0, last + letter)


def words_with_one_error(
    index: SuffixIndex, words: list[str], exact: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (position in `words`, position in the index) of words one letter apart.

    The last `exact` letters of a word must agree; before them exactly one letter is
    inserted, deleted or replaced. Every pair comes once.
    """
    portion = max(1, MOST_TRIED // len(index.alphabet))
    for start in range(0, len(words), portion):
        part = slice(start, start + portion)
        found = _search(index, Letters(words[part]), np.array(exact[part], dtype=np.int64))
        if len(found):
            pairs = np.unique(np.concatenate(found))
            yield pairs // index.words + start, pairs % index.words


def _search(index: SuffixIndex, letters: Letters, exact: np.ndarray) -> list[np.ndarray]:
    word = np.arange(len(exact))
    low, high = np.zeros(len(word), dtype=np.int64), np.full(len(word), index.words + 1)
    others = np.arange(1, len(index.alphabet))
    found, place = [], 0
    while len(word):
        free = place >= exact[word]
        left = place < letters.lengths[word]
        own = index.letter_numbers(letters.from_end(word, np.minimum(place, letters.lengths[word])))
        # One letter less: the next one is read from here.
        skip = free & left
        found.append(_finished(index, letters, word[skip], low[skip], high[skip], place + 1))
        # Any letter that occurs here: it comes on top of the word's own or in its place.
        count, at = len(others), np.flatnonzero(free)
        tried, number = np.repeat(at, count), np.tile(others, len(at))
        lower, upper = index.narrowed(number, low[tried], high[tried])
        some = upper > lower
        tried, number, lower, upper = tried[some], number[some], lower[some], upper[some]
        found.append(_finished(index, letters, word[tried], lower, upper, place))
        other = left[tried] & (number != own[tried])
        found.append(_finished(index, letters, word[tried[other]], lower[other], upper[other], place + 1))
        low, high = index.narrowed(own, low, high)
        going = left & (high > low)
        word, low, high, place = word[going], low[going], high[going], place + 1
    return [pairs for pairs in found if len(pairs)]


def _finished(
    index: SuffixIndex, letters: Letters, word: np.ndarray, low: np.ndarray, high: np.ndarray, place: int
) -> np.ndarray:
    """Read the rest of each word, from `place` on, without an error; the words that match."""
    matches = []
    while len(word):
        number = index.letter_numbers(letters.from_end(word, place))
        low, high = index.narrowed(number, low, high)
        some = high > low
        whole = some & (number == DELIMITER)
        matches.append(word[whole] * index.words + low[whole])
        going = some & ~whole
        word, low, high, place = word[going], low[going], high[going], place + 1
    return np.concatenate(matches) if matches else np.empty(0, dtype=np.int64)
