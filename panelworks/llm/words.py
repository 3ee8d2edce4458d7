"""Words and word shingles of texts as arrays of 64-bit codes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers, one per position of a shingle (the digits of pi, e and other constants).
_POSITION = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63,
     0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93], dtype=np.uint64)


class WordCodes(dict):
    """Memo of word -> 64-bit code; emptied when full, so a task's memory stays bounded."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def texts(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; none for a null text."""
    return text.lower().split() if text else []


def scrambled(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    codes = codes ^ (codes >> np.uint64(33))
    codes = codes * np.uint64(0xFF51AFD7ED558CCD)
    codes = codes ^ (codes >> np.uint64(33))
    codes = codes * np.uint64(0xC4CEB9FE1A85EC53)
    return codes ^ (codes >> np.uint64(33))


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of the runs of ``size`` words, in text order; a shorter text is one run of its own."""
    if not len(codes):
        return codes
    if len(codes) < size:
        whole = (codes * _POSITION[: len(codes)]).sum(dtype=np.uint64, keepdims=True)
        return scrambled(whole + np.uint64(len(codes)))
    runs = len(codes) - size + 1
    total = codes[:runs] * _POSITION[0]
    for i in range(1, size):
        total += codes[i : runs + i] * _POSITION[i]
    return scrambled(total)


# Lower-cases A-Z and blanks every other ASCII character that is neither a letter nor a digit.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased."""
    return text.translate(_PLAIN).split() if text else []
