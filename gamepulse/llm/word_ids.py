"""Token ids of texts put together from the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from gamepulse.llm.texts import hash_words

#: Words remembered by a worker process; at this number it starts afresh.
KNOWN_WORDS = 1_000_000


class WordIds:
    """Remembers the ids of words, so that each goes through ``encode_words`` once per process."""

    def __init__(self, encode_words: Callable[[list[str]], list[Sequence[int]]], lower: bool, most: int = KNOWN_WORDS):
        self.encode_words, self.lower, self.most = encode_words, lower, most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.ends = np.zeros(1 << 14, np.int64)  # of each word's ids, which begin where the last word's end

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = self.encode_words(words)
        first, lengths = len(self.known), np.fromiter(map(len, found), np.int64, len(found))
        total = self.used + int(lengths.sum())
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * total - self.used, np.uint32)])
        if first + len(found) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(first + len(found), np.int64)])
        self.ids[self.used : total] = [i for ids in found for i in ids]
        self.ends[first + 1 : first + 1 + len(found)] = self.used + np.cumsum(lengths)
        self.known.update(zip(hashes, range(first, first + len(found))))
        self.used = total

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
        """The ids of each row, whose words are given by their bytes in ``data``."""
        hashes, at, inverse = np.unique(hash_words(data, starts, ends, self.lower), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        if len(self.known) > self.most:
            self._forget()
        new = [k for k, h in enumerate(hashes) if h not in self.known]
        if new:
            raw = data.tobytes()
            self._learn([hashes[k] for k in new], [raw[starts[at[k]] : ends[at[k]]].decode() for k in new])
        word = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[inverse]
        begin, lengths = self.ends[word], self.ends[word + 1] - self.ends[word]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(begin - sums[:-1], lengths) + np.arange(sums[-1])]
        return np.split(ids, sums[firsts[1:-1]])
