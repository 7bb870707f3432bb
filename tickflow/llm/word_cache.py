"""Token ids of texts, put together from the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, islice

import numpy as np

#: Distinct words held before the cache drops the rarer ones, and characters of text taken at once.
MAX_WORDS = 200_000
CHUNK_CHARS = 4_000_000


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each (start, count), one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class _Numbers(dict):
    """Numbers its keys in the order in which they are asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordCache:
    """Encodes each distinct word once, and again only if it was rare when the cache was full.

    ``split`` gives a text's words, which joined are the text again; ``encode`` gives
    the ids of a list of words, in a row, and their numbers. Ids must not depend on
    a word's neighbours.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_words: int = MAX_WORDS,
    ):
        self.split, self.encode_words, self.max_words = split, encode, max_words
        self.index = _Numbers()
        self.ids, self.starts, self.counts, self.uses = (np.empty(0, np.int64) for _ in range(4))

    def _drop_rare(self) -> None:
        """Keeps the words that came more than once, at most half of what the cache may hold."""
        often = np.argsort(-self.uses, kind="stable")[: self.max_words // 2]
        kept = np.zeros(len(self.uses), bool)
        kept[often[self.uses[often] > 1]] = True
        index = _Numbers()
        for word in compress(self.index, kept.tolist()):
            index[word] = len(index)
        self.index, self.ids = index, self.ids[ragged(self.starts[kept], self.counts[kept])]
        self.counts, self.uses = self.counts[kept], self.uses[kept]
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of ids for each text."""
        if len(self.index) > self.max_words:
            self._drop_rare()
        index, known, found, n_words = self.index, len(self.index), [], []
        for text in texts:
            words = self.split(text)
            n_words.append(len(words))
            found.extend(map(index.__getitem__, words))
        if len(index) > known:
            ids, counts = self.encode_words(list(islice(index, known, None)))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        at = np.array(found, np.int64)
        uses = np.bincount(at, minlength=len(index))
        uses[:known] += self.uses
        self.uses = uses
        flat = self.ids[ragged(self.starts[at], self.counts[at])]
        word_ends = np.concatenate([[0], np.cumsum(self.counts[at])])
        return np.split(flat, word_ends[np.cumsum(n_words)[:-1]]) if texts else []


def chunks(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[slice]:
    """Runs of texts with at most so many characters together; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
