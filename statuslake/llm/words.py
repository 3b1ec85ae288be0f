"""Stable 64-bit hashes of words, kept for the words that a task has just seen."""

from __future__ import annotations

import xxhash


class WordHashes(dict):
    """``hashes[word]``; remembers about ``keep`` words, which changes speed only."""

    def __init__(self, keep: int = 1_000_000):
        super().__init__()
        self._keep = keep

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= self._keep:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, 42)
        return value
