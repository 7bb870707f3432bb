"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

#: Words in a shingle, and distinct words whose hashes a task remembers.
WORDS = 5
MAX_WORDS = 250_000
MIX = np.uint64(0x9E3779B97F4A7C15)

def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


class WordIndex(dict):
    """Numbers words between ASCII white space, with A-Z lower-cased, in the order they come.

    ``hashes`` has the hash of each number; its unused end is arbitrary.
    """

    def __init__(self):
        self.hashes = np.empty(1 << 16, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        if number == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, self.hashes])
        self.hashes[number] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return number

    def read(self, text: str | None) -> list[int]:
        return list(map(self.__getitem__, (text or "").encode("utf-8", "surrogatepass").lower().split()))


_index = WordIndex()


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of the text."""
    if len(_index) > MAX_WORDS:
        _index.clear()
    numbers = _index.read(text)
    return _index.hashes[np.array(numbers, np.int64)]


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of the text's words, which lie between ASCII white space, with A-Z lower-cased.

    Fewer than ``WORDS`` words make one shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    size = min(WORDS, len(hashes))
    if not size:
        return np.empty(0, np.uint64)
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = scramble(out ^ hashes[i : i + count])
    return np.unique(out)
