"""Shared helpers for byte-level vocabularies."""

from __future__ import annotations

from collections.abc import Callable

from tokenizers.pre_tokenizers import ByteLevel

_MAX_CACHE_ENTRIES = 400_000


class MemoCache(dict):
    """A memoization cache that evicts all entries when it reaches its size limit."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next code point from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]
